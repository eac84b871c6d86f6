"""Documents with a label for each line, on which the line model learns where content and boilerplate meet.

A line begins with C (content) or B (boilerplate) and a space.  All are made up.
"""

DOCUMENTS = [x.split("\n") for x in """
B HOME | NEWS | SPORT | CONTACT
B LOG IN | REGISTER
C The river rose by two metres in the night, and the lower bridge was closed before the first buses left.
C Nobody was hurt. The mayor said that the sand bags would stay in place until the end of the week.
C By noon the water had begun to fall.
B SHARE *** PRINT *** SAVE
B SUBSCRIBE NOW!! DO NOT MISS OUT!!

C We planted the first rows of beans in April, when the soil was warm enough to walk on with bare feet.
C They came up in nine days.
B BUY SEEDS!! BEST PRICES!! ORDER TODAY!!
B BUY SEEDS!! BEST PRICES!! ORDER TODAY!!
C In June the plants were as tall as the fence, and we picked the first pods a week before our neighbours did.
C The second sowing did less well because of the long dry weeks in July, but it still fed the family.
B <<< BACK | TOP | NEXT >>>

B MENU
B $$$ OFFERS $$$ SALE $$$ DEALS $$$
C La maison se trouve au bord du lac, à dix minutes de la gare, et elle a gardé ses vieux volets bleus.
C On y arrive par un petit chemin.
C Le soir, les voisins se retrouvent sur le quai pour parler du temps, de la pêche et des enfants partis en ville.
B CONTACT | AIDE | PLAN DU SITE
B *** *** *** ***

C Der Zug hielt an jedem kleinen Bahnhof, und an jedem stieg jemand mit einem Korb voller Äpfel ein.
C Niemand hatte es eilig, denn die Ernte war eingebracht und der Winter noch weit.
C Am Abend kamen wir an.
B JETZT KAUFEN!! NUR HEUTE!! GRATIS!!
B START | SUCHE | HILFE | IMPRESSUM
B START | SUCHE | HILFE | IMPRESSUM

B click!!! here!!! win!!! free!!! prizes!!! now!!!
B ### tags ### garden ### house ### summer ###
C El taller abre a las ocho, y antes de las nueve ya hay tres bicicletas en la puerta y un perro dormido al sol.
C Su dueña aprendió el oficio de su padre y todavía usa las mismas llaves que él compró hace cuarenta años.
B INICIO | TIENDA | AYUDA
C Arregla todo lo que tenga ruedas.
C Cuando llueve, los clientes se quedan a tomar café y a contar las noticias del barrio hasta que escampa.
B &&& more &&& more &&& more &&&
""".strip().split("\n\n")]

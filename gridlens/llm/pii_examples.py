"""Labelled lines that the chain model for personal data is fitted on.

Each piece of personal data stands in brackets after its kind; all else is none.
Many are written in ways that the fixed patterns pass over.  All are made up.
"""

LINES = """
Call [phone 555-010-4477] before noon.
Her number is [phone (555) 010-2231], ask for room 12.
Office: [phone (212) 555-0143] or [phone 212-555-0178]
fax [phone 555.010.9921] for orders
You reach us at [phone 415 555 0132] from 9 to 17.
Ring [phone 650 555 0119] on 3 May
mobile [phone 5550104433]
Tel. [phone 030 5550 1234] in Berlin
Telefon [phone 0221 5550123], Zimmer 4
Rufen Sie [phone 089-5550-1765] an
tél. [phone 01 55 50 12 34] le matin
Appelez le [phone 06 55 50 98 21] avant 18 h
móvil [phone 655 501 223] por la tarde
llame al [phone 611 550 943] o al [phone 933 551 078]
teléfono [phone 915 550 187], planta 3
from abroad [phone 0044 20 5550 1234]
or [phone 1-800-555-0199] free of charge
dial [phone 1 (800) 555-0142] now
write or phone [phone (303)555-0187]
international [phone +1 (555) 010-9911]
and [phone +49 30 5550 1299] too
or [phone +34 915 550 122] in Madrid
paid with [card 4111.1111.1111.1111] in March
card [card 4000 0000 0000 0002] expires 04/27
card [card 5555-5555-5555-4444] was refused
card [card 378282246310005] is new
the card [card 4242424242424242] works
old card [card 5105.1051.0510.5100] blocked
write to [email ann@mailhost] today
from [email root@localhost] at night
mail [email joe.doe7@example.org] or come by
the list [email team-2@lists.example.com] is open
copy [email build@ci-server4] on errors
host [ip 192.0.2.17] is down
ping [ip 198.51.100.4] and [ip 203.0.113.250] again
on 2024-03-01 and 2023-11-30 it rained
from 01.03.2024 to 15.04.2024
due 12-05-2023 at the latest
In 1998 and 2004 the house had 12 rooms
between 1914-1918 and 1939-1945
pages 120-134 and 200-215
version 1.2.3 replaced 1.2.2 in 2020
release 10.4.12 of 2021-06-15
order 20240317 has 3 items
order 1234567 was sent in 2 boxes
invoice 2023-001245 is paid
part 44-1203-B fits models 300 and 450
it costs 12.50 or 1299.00 with tax
sold 1.250.000 copies in 14 countries
a total of 12 400 300 people in 2011
about 350 000 people and 20 000 cars
values 12 15 18 21 24 and 27
rows 100 200 300 400 500
seasons 1997 1998 1999 2000 and 2001
years 2006 2007 2008
scores 3 4 5 and 10 11 12
at 10.30 and 14.45 on 7 days
52.5200 13.4050 is the place
number 4111111111111112 is not valid
serial 1234567890123456 on the back
id 8837465920184756 in the log
serial 9081726354657483 again
ISBN 978-3-16-148410-0 in print
commit 9f8a7b6c5d4e3f2a1b0c fixes it
key a81bc81b-dead-4e5d-abff-90865d1e13b1 is known
the 3rd of 5 and the 21st
see section 4.2.1 and table 7
follow @news24 and @weather
2 apples @ 3 each
chapter (12) and note (345)
in (2019) and (2020) alike
timestamp 1700000000123 in the log
999.999.999.999 is no address
""".strip().split("\n")

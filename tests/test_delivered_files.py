"""Delivered files whose headers and character sets differ; all contents are made up for the tests."""

import pytest
from gridlens.plans import jobs

FILES = {
    "a.csv": 'mes_dt,criterio\n2024-03-01,caída\n2024-03-02,"two\nlines"\n,x\n'.encode(),
    "b.csv": "﻿ Fecha ,Nota, CRITERIO\n3/1/2024,ñ,Caída \n3/1/2023,,\n".encode(),
    "c.csv": 'otro_mes,fecha_de_alta,criterio\r\n2024-03-01 00:00:00,x,"caída"\r\n2024-13-01,x,  \r\n'.encode("latin-1"),
    "d.csv": "id,criterio,mes_dt,fecha\n1,a|b,2024-05-01,2023-01-01\n".encode(),
    "e.csv": "mes_dt,criterio\n".encode(),
}


def _folder(tmp_path, files):
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    return str(tmp_path)


@pytest.mark.parametrize("content", ["day,criterio\n2024-01-01,x\n", "mes_dt,rule\n2024-01-01,x\n", "mes_dt,criterio\nbad,x\n", ",".join(f"c{i}" for i in range(80)) + "\n1\n"])
def test_files_without_what_the_report_needs_are_errors(spark, tmp_path, content):
    with pytest.raises(Exception, match="column|no flag date"):
        jobs.flag_files_report(spark, _folder(tmp_path, {"e.csv": FILES["e.csv"], "z.csv": content.encode()}))


def test_a_missing_folder_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        jobs.flag_files_report(spark, f"{tmp_path}/none")

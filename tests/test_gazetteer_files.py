"""Gazetteer exports parsed by their own headers.  All files here are made up for the test."""

from __future__ import annotations

import os

import pytest

from airshed import jobs
from airshed.sources.files import read_gazetteer_csv

FILES = [
    (1, b"TAMBON_E,AMPHOE_E,CHANGWAT_E,LAT,LONG,X\nT1,D1, Alpha ,1.5,2.5,x\n\n,,,,,\nT2,NA,Beta,null,3,y"),
    (2, b'\xef\xbb\xbf"LONG","CHANGWAT_E","LAT","AMPHOE_E","TAMBON_E"\r\n"4","Gam""ma, x","5","D\r\n3","T3"\r\n'),
    (3, b"TAMBON_E,AMPHOE_E,CHANGWAT_E,LAT\nT4,D4,Delta,1\n"),
    (4, None),
    (5, b""),
    (7, b"CHANGWAT_E,LAT,LONG,AMPHOE_E,TAMBON_E\nEta,7\nZeta,8,9,D8,T8,more\n"),
    (6, b'TAMBON_E,AMPHOE_E,CHANGWAT_E,LAT,LONG\n"T5,D5,Cut off'),
]


def test_each_file_is_read_by_its_own_header(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "new_run_dir", lambda spark, prefix: f"{tmp_path}/run")
    spark.createDataFrame(FILES, "file_id bigint, content binary").write.parquet(f"{tmp_path}/gazetteer_files.parquet")
    out = jobs.import_gazetteer_csv(spark, str(tmp_path))
    assert sorted(map(tuple, out.collect())) == [
        (1, 1, "T1", "D1", " Alpha ", 1.5, 2.5),
        (1, 2, None, None, None, None, None),
        (1, 3, "T2", None, "Beta", None, 3.0),
        (2, 1, "T3", "D\r\n3", 'Gam"ma, x', 5.0, 4.0),
        (7, 1, None, None, "Eta", 7.0, None),
        (7, 2, "T8", "D8", "Zeta", 8.0, 9.0),
    ]
    unusable = {r.file_id: r.reason for r in spark.read.parquet(f"{tmp_path}/run/unusable_files").collect()}
    assert sorted(unusable) == [3, 4, 5, 6] and "LONG" in unusable[3]
    irregular = spark.read.parquet(f"{tmp_path}/run/irregular_records").collect()
    assert sorted((r.file_id, r.record_no) for r in irregular) == [(7, 1), (7, 2)]


def test_a_folder_with_different_headers_is_refused(spark, tmp_path):
    for file_id, content in FILES[:2]:
        with open(os.path.join(tmp_path, f"{file_id}.csv"), "wb") as file:
            file.write(content)
    with pytest.raises(Exception, match="header"):
        read_gazetteer_csv(spark, str(tmp_path)).collect()

"""Files with unusual names, stores shared by several jobs, and jobs that were
stopped.  All file contents are made up for the tests."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from touchline.functions import cleaning, documents
from touchline.sources.csv_files import scan_csv, terms_rows

HEADER = "Team,Investment required,Profit per goal"


def _folder(spark, purpose):
    return tempfile.mkdtemp(prefix=f"{purpose}-", dir=spark.conf.get("spark.checkpoint.dir"))


def _write(folder, name, *lines):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        f.write("\r\n".join(lines) + "\r\n")
    return path


def test_csv_columns_are_found_by_name(spark):
    folder = _folder(spark, "csv")
    _write(folder, "a b.csv", HEADER, "Norte,$1,$2")
    _write(folder, "a+b%20ñ.csv", "Profit per goal,Note,Team,Investment required", "$4,x,Sur,$3")
    rows = {r["file_name"]: (r["row_num"], r["team"], r["investment_required"], r["profit_per_goal"]) for r in terms_rows(scan_csv(spark, folder)).collect()}
    assert rows == {"a b.csv": (1, "Norte", "$1", "$2"), "a+b%20ñ.csv": (1, "Sur", "$3", "$4")}


@pytest.mark.parametrize(
    "cell, text",
    [("(Sáb) 5 Sep 2020 (W36)", "5 Sep 2020"), ("(Sat) 5 Sep 2020 (W36)", "5 Sep 2020"), ("(Sat) 5", None), ("2020-09-05", None), (None, None)],
)
def test_date_stands_between_weekday_and_last_white_space(spark, cell, text):
    df = spark.createDataFrame([(cell,)], "cell string")
    assert df.select(cleaning.date_part(F.col("cell"))).first()[0] == text


def test_only_whole_strict_json_objects_are_objects(spark):
    cases = {'{"a": "x"}': True, " {} ": True, '{"a": 1} junk': False, "{'a': 1}": False, "[1]": False, '{"a": 1}, {"b": 2}': False, "x": False}
    df = spark.createDataFrame([(k,) for k in cases], "document string")
    found = {r["document"]: r["ok"] for r in df.select("document", documents.is_object(F.col("document")).alias("ok")).collect()}
    assert found == cases

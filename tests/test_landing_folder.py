"""Landing folders as they arrive, long and odd texts, and the keyed merge
without success markers. Rows written out here are made up."""

import datetime as dt
import glob
import json
import os
import tempfile

from pyspark.sql import functions as F

from tessera.functions.coding import parse_string_array
from tessera.functions.timefmt import parse_event_time
from tessera.operators.members import member_lookup, register_sql_member_lookup
from tessera.sources.readers import read_csv
from tessera.sources.schemas import PATIENTS


GOOD = [
    {"transaction_id": "a", "ts": "2025-01-01 10:00:00.", "amount": 1.5},
    {"transaction_id": "n", "customer_id": None, "unknown": [1, 2]},
    {"transaction_id": "own", "file_name": "f1", "landed_at": "2025-07-01T08:30:00.250000"},
]
BROKEN = [
    '{"transaction_id": "b", "amount": ',  # cut off
    '{"transaction_id": "c", "amount": "abc"}',  # a value of another type
    '{"transaction_id": "d", "customer_id": 1.5}',
    '{"transaction_id": "e"}{"transaction_id": "f"}',  # two objects on one line
    '{"transaction_id": "g"} and more',
    '[{"transaction_id": "h"}]',
    "null",
    "",
    "  ",
]


def landed_folder():
    """Two files of good and broken lines."""
    folder = tempfile.mkdtemp(prefix="landing-")
    lines = [json.dumps(x) for x in GOOD] + BROKEN
    for name, some in (("a.json", lines[::2]), ("b.json", lines[1::2])):
        with open(os.path.join(folder, name), "w") as handle:
            handle.writelines(line + "\n" for line in some)
    return folder


def assert_every_line_is_kept(rows, broken):
    assert sorted(r.transaction_id for r in rows) == ["a", "n", "own"]
    assert sorted(r.raw_line for r in broken) == sorted(BROKEN)
    assert all(r.file_name.endswith((".json", "f1")) for r in [*rows, *broken])
    assert all(r.landed_at is not None for r in broken)


def test_exports_keep_empty_text_line_breaks_and_outer_spaces(spark):
    folder = tempfile.mkdtemp(prefix="export-")
    with open(os.path.join(folder, "m.csv"), "w", newline="") as handle:
        handle.write('tax_id,name,address,plan\n007," Ana, ""A"" ","Rua 1\r\nfundos\n",""\n,Bia,,\n')
    rows = read_csv(spark, folder, PATIENTS, quoted=True).collect()
    assert {tuple(r) for r in rows} == {("007", ' Ana, "A" ', "Rua 1\r\nfundos\n", ""), (None, "Bia", None, None)}


def test_long_plan_arrays_and_times_with_a_newline(spark):
    plans = [json.dumps(["x" * 90_000]), json.dumps(["Ouro"] * 10_000), '["a" ]', '["a",]', '["a"]\n', '["a', "[]"]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(plans)], "i int, p string")
    sizes = df.orderBy("i").select(F.size(parse_string_array("p"))).collect()
    assert [r[0] for r in sizes] == [1, 10_000, 1, None, 1, None, 0]
    times = spark.createDataFrame([("2025-01-01 10:00:00\n",), ("2025-01-01 10:00:00",)], "ts string")
    assert [r[0] is None for r in times.select(parse_event_time("ts")).collect()] == [True, False]


def test_lookups_trim_alike(spark):
    members = spark.createDataFrame([("Ana", "00000000000", "Rua 1", "Ouro")], "name string, tax_id string, address string, plan string")
    members.createOrReplaceTempView("lookup_members")
    name = register_sql_member_lookup(spark, "lookup_members", "lookup_trims")
    for text in ("\t0", " 0 ", "0", ""):
        assert member_lookup(members, text).count() == spark.sql(f"SELECT * FROM {name}('{text}')").count() == 0

import os
import tempfile

from pyspark.sql import functions as F

from tessera.sources import schemas
from tessera.sources.readers import read_csv, read_json


def test_malformed_json_lines_become_null_rows(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    # made-up landing file: one good line, one broken line, one with an extra field
    with open(os.path.join(folder, "part-0.json"), "w") as handle:
        handle.write('{"transaction_id":"a","customer_id":1,"ts":"2025-01-01 00:00:00.","amount":1.5}\n')
        handle.write('{"transaction_id":"b", "customer_id": \n')
        handle.write('{"transaction_id":"c","customer_id":2,"extra":true}\n')
    df = read_json(spark, folder, schemas.TRANSACTION_PAYLOAD)
    got = sorted((r.transaction_id or "", r.customer_id) for r in df.collect())
    assert got == [("", None), ("a", 1), ("c", 2)]


def test_csv_inference_and_declared_schema(spark):
    folder = tempfile.mkdtemp(prefix="export-")
    # made-up member export with a zero-led tax id
    with open(os.path.join(folder, "m.csv"), "w") as handle:
        handle.write("tax_id,name,address,plan\n00012345678,Ana,Rua 1,Ouro\n")
    inferred = read_csv(spark, folder)
    declared = read_csv(spark, folder, schemas.PATIENTS)
    assert inferred.first().tax_id == 12345678
    assert declared.first().tax_id == "00012345678"
    assert declared.where(F.col("plan") == "Ouro").count() == 1

"""Amount texts do not depend on the session's mode."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.text import decimal_text, double_text

TEXTS = {
    "0": "0.0", "0.00000012": "0.00000012", "-0.00000001": "-0.00000001", "-5": "-5.0",
    "4521870093.25": "4521870093.25", "100": "100.0", "999999999999999.99999999": "999999999999999.99999999",
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_amounts_are_plain_text(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = spark.createDataFrame([(Decimal(v), t) for v, t in TEXTS.items()] + [(None, None)], "v decimal(23,8), t string")
        got = rows.select("t", decimal_text(F.col("v")).alias("text")).collect()
        assert all(r["t"] == r["text"] for r in got), got
        assert spark.range(1).select(double_text(F.lit(-1.5))).first()[0] == "-1.5"
        assert spark.range(1).select(decimal_text(F.lit(Decimal(12)))).first()[0] == "12.0"
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)

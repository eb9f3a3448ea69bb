"""Types of extract columns as files arrive, with one column that changes its type."""

from ledgerlake.plans.arriving import add_files, types_by_file

FILES = {
    "product_20180101_1.csv": ["product_rk,product_name,effective_from_date", "1,5,2018-01-02", "2,NA,2018-13-02"],
    "product_20180102_1.csv": ["product_rk,product_name", '3,"b, c"', "3"],
    "product_20180103_1.csv": ["product_rk,effective_from_date"],
    "product_20180104_1.csv": ["product_rk", "x,too long"],
    "deal_info_20180101_1.csv": ["product_rk,product_rk", "1.5,True"],
}
EXPECTED = {
    ("product_20180101_1.csv", "product_rk", 2, "bigint", None),
    ("product_20180101_1.csv", "product_name", 1, "bigint", None),
    ("product_20180101_1.csv", "effective_from_date", 2, "string", "Y-M-D"),
    ("product_20180102_1.csv", "product_rk", 4, "bigint", None),
    ("product_20180102_1.csv", "product_name", 2, "string", None),
    ("product_20180103_1.csv", "product_rk", 4, "bigint", None),
    ("product_20180103_1.csv", "effective_from_date", 2, "string", "Y-M-D"),
    ("deal_info_20180101_1.csv", "product_rk", 2, "string", None),
}


def lines(spark, names):
    rows = [(name, i, line.encode()) for name in names for i, line in enumerate(FILES[name], 1)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line binary")


def test_files_one_by_one_are_typed_like_all_at_once(spark, layers):
    one_by_one, at_once = layers.table("logs", "one_by_one"), layers.table("logs", "at_once")
    for name in FILES:
        add_files(lines(spark, [name]), one_by_one)
    add_files(lines(spark, list(FILES)), one_by_one)  # known files count once
    add_files(lines(spark, list(FILES)), at_once)
    for table in (one_by_one, at_once):
        assert {tuple(r) for r in types_by_file(spark.table(table)).collect()} == EXPECTED

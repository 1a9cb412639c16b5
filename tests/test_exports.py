"""CSV exports cleaned by the folder, and audit samples as CSV for reviewers."""

import datetime as dt
import glob

from tablescrub.jobs.exports import clean_csv_folder
from tablescrub.jobs.sampling import write_review
from tablescrub.plans.clean import clean_table
from tablescrub.sources.csv import read_csv, write_csv
from tablescrub.spec import DatasetSpec

SCHEMA = "id long, title string, pay_rate string, day string, note string"
# Made up; the notes hold what CSV files easily lose.
ROWS = [
    (1, "?clerk", "5", "1/2/2020", 'a "b"\nc,\t'),
    (2, "chef ", "-1", "2020-01-02", "  "),
    (3, None, "7.5", None, ""),
    (4, "cook", "x", "2020-01-02", None),
    (5, "aide", "1", "2020-01-03", "\\N"),
]


def test_each_export_succeeds_or_fails_alone(spark, scratch_dir):
    specs = [DatasetSpec(i, i, date_columns=("day",)) for i in ("good", "gone", "blank", "headless")]
    df = spark.createDataFrame(ROWS, SCHEMA)
    write_csv(df, f"{scratch_dir}/good.csv")
    spark.createDataFrame([], "line string").coalesce(1).write.text(f"{scratch_dir}/blank.csv")
    spark.createDataFrame([("1,clerk,5,2020-01-02,x",)], "line string").write.text(f"{scratch_dir}/headless.csv")
    for _ in range(2):
        found = {r.dataset_id: r for r in clean_csv_folder(spark, specs, scratch_dir, f"{scratch_dir}/out").collect()}
        assert tuple(found["good"])[1:] == (5, 3, 13, "ok", None)
        for failed in ("gone", "blank", "headless"):
            assert tuple(found[failed])[1:5] == (None, None, None, "failed") and found[failed].error
    written = read_csv(spark, f"{scratch_dir}/out/good").collect()
    assert {r.note for r in written} == {ROWS[0][4], "", "\\N"}


def test_review_sheet_sets_original_beside_cleaned(spark, scratch_dir):
    spec = DatasetSpec("x", "x", date_columns=("day",))
    df = spark.createDataFrame(ROWS, SCHEMA)
    sheet = write_review(spark, df, spec, "id", scratch_dir)
    rows = {r.id: r for r in sheet.collect()}
    assert sheet.columns == ["id", "kept", "title", "title_cleaned", "pay_rate", "pay_rate_cleaned", "day", "day_cleaned"]
    assert tuple(rows[1]) == (1, True, "?clerk", "CLERK", "5", 5.0, "1/2/2020", "2020-01-02")
    assert tuple(rows[2]) == (2, False, "chef ", None, "-1", None, "2020-01-02", None)
    assert tuple(rows[3]) == (3, True, None, None, "7.5", 7.5, None, None)
    assert all(len(glob.glob(f"{scratch_dir}/{name}/part-*")) == 1 for name in ("raw", "cleaned", "review"))
    raw = read_csv(spark, f"{scratch_dir}/raw", schema=df.schema)
    assert sorted(map(tuple, raw.collect())) == ROWS
    cleaned = clean_table(df, spec).df
    assert {r.id: r.day for r in read_csv(spark, f"{scratch_dir}/cleaned", schema=cleaned.schema).collect()} == {1: dt.date(2020, 1, 2), 3: None, 5: dt.date(2020, 1, 3)}

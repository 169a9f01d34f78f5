"""Only rows that may have to meet others are moved with all their columns."""

from pyspark.sql import functions as F

from rawflow.operators import changes, checks, duplicates, marks, profile, records
from rawflow.operators.reconcile import differing_rows
from rawflow.plans import publish


def _plan(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def test_only_possible_doubles_are_set_apart(spark):
    rows = spark.range(5000).selectExpr("id", "if(id % 2 = 0, null, id) AS x").union(
        spark.sql("SELECT 8L, CAST(null AS LONG)"))
    repeated, single = marks.split_repeated(rows, ["id", "x"])
    assert repeated.where("id = 8").count() == 2 and repeated.count() < 20
    assert repeated.count() + single.count() == 5001
    assert duplicates.drop_exact_duplicates(rows).count() == 5000
    assert [tuple(r) for r in duplicates.exact_duplicate_rows(rows).collect()] == [(8, None, 2)]


def test_rows_alike_in_both_copies_are_not_compared(spark):
    one = spark.range(200_000).selectExpr("id", "concat('n', id) AS name")
    two = one.where("id % 2 <> 0")
    found = differing_rows(one, two)
    assert found.where("id % 2 = 0").count() == 100_000
    assert found.where("id % 2 <> 0").count() < 1000


def test_stored_rows_without_update_stay_in_place(spark):
    stored = spark.range(3000).selectExpr("if(id = 7, null, concat('r', id)) AS reference_analyse",
                                          "'p' AS code_parametre", "1D AS resultat_numerique",
                                          "'1' AS resultat_alphanumerique")
    updates = stored.where("reference_analyse IN ('r1', 'r2') OR reference_analyse IS NULL").selectExpr(
        "*", "timestamp'2024-01-01' AS extracted_at", "1 AS batch_no").withColumn("resultat_numerique", F.lit(2.0))
    unmoved, moved = changes.merge_parts(stored, updates)
    assert unmoved.count() > 2980 and unmoved.count() + moved.count() == 3000
    assert {r[0] for r in moved.where("resultat_numerique = 2").collect()} == {"r1", "r2"}


def test_lists_are_not_gathered_for_every_key(spark):
    rows = spark.sql("SELECT 'r' AS reference_analyse, 'c' AS code_commune, 'p' AS code_parametre, "
                     "timestamp'2024-01-01' AS date_prelevement, array('n') AS reseaux")
    gathered = [line for line in _plan(checks.quality_summary(rows)) if "collect_set" in line]
    assert gathered and all("keys=[]" in line for line in gathered)


def test_distinct_values_are_counted_without_a_row_for_all_columns(spark):
    rows = spark.sql("SELECT * FROM VALUES (0D, 'a', array('x')), (-0D, 'b', array('x')), "
                     "(double('NaN'), null, null), (double('NaN'), 'b', array(null)) AS t(d, s, l)")
    found = profile.column_profile(rows.withColumn("none", F.lit(None).cast("string")))
    assert not any("Expand" in line for line in _plan(found))
    assert {r["column_name"]: r["distinct_values"] for r in found.collect()} == {"d": 2, "s": 2, "l": 2, "none": 0}


def test_kinds_of_values_are_counted_without_sorting_them(spark):
    recs = spark.sql("""SELECT parse_json(j) AS rec FROM VALUES ('{"a": 1, "b": null}'), ('{"a": "x"}') AS t(j)""")
    found = records.infer_fields(recs)
    first = [line for line in _plan(found) if "Aggregate" in line][-1]
    assert "HashAggregate" in first
    assert {tuple(r) for r in found.collect()} == {("a", 2, 2, "mixed"), ("b", 1, 0, "null")}


def test_partitions_can_be_read_in_tasks_of_their_own(spark, scratch):
    rows = spark.range(60).selectExpr("id", "nullif(concat('d', id % 6), 'd0') AS code_departement")
    publish.publish_partitioned(rows, "marks_parts", root=scratch)
    keys = [k for k, _ in publish.partition_locations(spark, "marks_parts")]
    read = publish.read_apart(spark, "marks_parts", keys)
    tasks = read.groupBy(F.spark_partition_id()).agg(F.countDistinct(F.coalesce("code_departement", F.lit(""))))
    assert read.count() == 60 and {r[1] for r in tasks.collect()} == {1}

"""Property tests against brute-force Python versions."""

from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.money import greater_than_mean, round_mean_half_away
from tessera.operators.ids import assign_ids

cents = st.integers(min_value=-10**12, max_value=10**12)
counts = st.integers(min_value=1, max_value=10**6)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(cents, counts), min_size=1, max_size=40))
def test_rounded_mean_matches_decimal_arithmetic(spark, pairs):
    rows = [(Decimal(c).scaleb(-2), n) for c, n in pairs]
    df = spark.createDataFrame(rows, "s decimal(38,2), n bigint")
    got = [r[0] for r in df.select(round_mean_half_away(F.col("s"), F.col("n"))).collect()]
    with localcontext() as ctx:
        ctx.prec = 60  # exact enough: a tie is exact, a non-tie is far from one
        want = [(Decimal(c) / Decimal(100 * n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
                for c, n in pairs]
    assert got == want


@settings(max_examples=10, deadline=None)
@given(st.lists(cents, min_size=1, max_size=30), cents)
def test_mean_comparison_is_exact(spark, values, probe):
    rows = [(Decimal(v).scaleb(-2),) for v in values]
    stats = spark.createDataFrame(rows, "x decimal(20,2)").agg(
        F.sum("x").alias("s"), F.count("x").alias("n")).first()
    df = spark.createDataFrame([(Decimal(probe).scaleb(-2),)], "p decimal(20,2)")
    got = df.select(greater_than_mean(F.col("p"), F.lit(stats.s), F.lit(stats.n))).first()[0]
    assert got == (Fraction(probe, 100) > Fraction(sum(values), 100 * len(values)))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 10**6)), min_size=1, max_size=200),
       st.integers(1, 6))
def test_ids_follow_the_order_and_have_no_gaps(spark, rows, parts):
    df = spark.createDataFrame(rows, "a int, b bigint")
    numbered = assign_ids(df.repartition(parts), [F.asc("a"), F.asc("b")], start=5,
                          partitions=parts, drop_copies=True)
    got = sorted((r.new_id, r.a, r.b) for r in numbered.collect())
    want = [(5 + i, a, b) for i, (a, b) in enumerate(sorted(set(rows)))]
    assert got == want


small_keys = st.one_of(st.none(), st.integers(0, 4))
small_text = st.one_of(st.none(), st.sampled_from(["a", "b", "B", "a "]))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(small_keys, small_text, small_text), max_size=40))
def test_copy_removal_is_distinct(spark, rows):
    from tessera.operators.dedup import drop_exact_copies
    df = spark.createDataFrame(rows, "k bigint, x string, y string")

    def order(r):
        return tuple((v is None, str(v)) for v in r)
    got = sorted((tuple(r) for r in drop_exact_copies(df).collect()), key=order)
    assert got == sorted(set(rows), key=order)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(small_text, small_text), max_size=40))
def test_dependency_violations_match_brute_force(spark, rows):
    from tessera.operators.normalize import dependency_violations
    df = spark.createDataFrame(rows, "lhs string, rhs string")
    got = {r.lhs: r.n for r in dependency_violations(df, ["lhs"], ["rhs"], "n").collect()}
    groups = {}
    for lhs, rhs in rows:
        groups.setdefault(lhs, set()).add(rhs)
    assert got == {lhs: len(vals) for lhs, vals in groups.items() if len(vals) > 1}

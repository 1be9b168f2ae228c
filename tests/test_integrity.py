import pytest

from tessera.plans import integrity_jobs as jobs

from table_checks import assert_same_rows, duck_rows, odd_dir

CASES = {
    "not_null_violations": (jobs.not_null_violations, jobs.NOT_NULL_VIOLATIONS_SQL),
    "primary_key_violations": (jobs.primary_key_violations, jobs.PRIMARY_KEY_VIOLATIONS_SQL),
    "unique_violations": (jobs.unique_violations, jobs.UNIQUE_VIOLATIONS_SQL),
    "foreign_key_violations": (jobs.foreign_key_violations, jobs.FOREIGN_KEY_VIOLATIONS_SQL),
    "predicate_violations": (jobs.predicate_violations, jobs.PREDICATE_VIOLATIONS_SQL),
    "enum_violations": (jobs.enum_violations, jobs.ENUM_VIOLATIONS_SQL),
    "type_bound_violations": (jobs.type_bound_violations, jobs.TYPE_BOUND_VIOLATIONS_SQL),
    "stock_violations": (jobs.stock_violations, jobs.STOCK_VIOLATIONS_SQL),
    "validate_database": (jobs.validate_database, jobs.VALIDATE_DATABASE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_check_matches_sql(spark, sf001, name):
    job, sql = CASES[name]
    rows = job(spark, sf001).collect()
    assert rows, "the extracts break every kind of rule somewhere"
    assert_same_rows(rows, duck_rows(sql, sf001))


@pytest.mark.parametrize("name", sorted(CASES))
def test_check_matches_sql_on_odd_rows(spark, name):
    folder = odd_dir()
    if folder is None:
        pytest.skip("no odd-row tables")
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder).collect(), duck_rows(sql, folder))

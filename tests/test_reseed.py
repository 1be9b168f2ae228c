from tessera.plans import reseed_jobs
from tessera.session import new_run_dir
from tessera.sources.releases import current_release

from table_checks import assert_same_rows, duck_rows, odd_dir


def test_reseed_ids_match_sql(spark, sf001):
    rows = reseed_jobs.ticketing_reseed(spark, sf001).collect()
    assert_same_rows(rows, duck_rows(reseed_jobs.TICKETING_RESEED_SQL, sf001))


def test_reseed_rewrites_references(spark):
    folder = odd_dir()
    out = new_run_dir(spark, "reseed-test")
    pairs = reseed_jobs.ticketing_reseed(spark, folder, out)
    assert_same_rows(pairs.collect(), duck_rows(reseed_jobs.TICKETING_RESEED_SQL, folder))
    out = current_release(spark, out)
    sql = """
    WITH tier AS (SELECT DISTINCT * FROM ticket_tier),
         p AS (SELECT DISTINCT * FROM ticket_purchase),
         tmap AS (SELECT ticket_type_id AS old, MIN(n) AS new FROM (
             SELECT ticket_type_id, ROW_NUMBER() OVER (ORDER BY ticket_type_id NULLS LAST,
                 event_id NULLS LAST, type_name NULLS LAST, price NULLS LAST,
                 allocated_quantity NULLS LAST) AS n FROM tier) x
             WHERE ticket_type_id IS NOT NULL GROUP BY ticket_type_id HAVING COUNT(*) = 1)
    SELECT tmap.new AS ticket_type_id, COUNT(*) FROM p LEFT JOIN tmap ON tmap.old = p.ticket_type_id
    GROUP BY 1
    """
    got = spark.read.parquet(f"{out}/ticket_purchase.parquet").groupBy("ticket_type_id").count()
    assert_same_rows(got.collect(), duck_rows(sql, folder))
    venues = spark.read.parquet(f"{out}/ticket_venue.parquet")
    assert venues.agg({"venue_id": "min"}).first()[0] == 1

"""Streaming jobs: results after several batches and a restart equal the batch jobs."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from buyerlens.operators import metrics as M
from buyerlens.operators import text_features as TF
from buyerlens.operators import validation as V
from buyerlens.plans.streams import stream_invoice_alerts
from buyerlens.session import new_workspace
from buyerlens.sources import tables
from buyerlens.streaming import invoices as SI
from buyerlens.streaming import metrics as SM
from buyerlens.streaming import purchases as SP
from buyerlens.streaming import reviews as SR
from buyerlens.streaming.common import read_batches, read_latest_snapshot, run_to_completion

from .conftest import bag


def land_in_parts(df, folder: str, parts: int, order=None) -> list[str]:
    """Write ``df`` as ``parts`` separate landed files (one folder each) and return them."""
    df = df.withColumn("__part", F.pmod(F.monotonically_increasing_id(), F.lit(parts)))
    if order is not None:
        # Ordered arrival: consecutive ranges of the order go to consecutive files.
        df = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(*order)) - 1)
    names = []
    for i in range(parts):
        name = f"{folder}/part-{i:03d}"
        df.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(name)
        names.append(name)
    return names


def staged_copy(spark, parts_dirs, landing):
    """Move part folders into the landing folder one at a time (as arriving files)."""
    for i, d in enumerate(parts_dirs):
        spark.read.parquet(d).coalesce(1).write.mode("append").parquet(landing)
        yield i


def test_review_flags_survive_restart(spark, odd):
    ws = new_workspace(spark, "test-stream-flags")
    reviews = tables.reviews(spark, odd)
    parts = land_in_parts(reviews, ws.path("parts"), 4)
    landing, target, ck = ws.path("landing"), ws.path("movie_review"), ws.path("ck")
    steps = staged_copy(spark, parts, landing)
    next(steps)
    next(steps)
    run_to_completion(SR.review_flag_stream(spark, landing, target, ck, max_files_per_trigger=1))
    mid = spark.read.parquet(target).count()
    for _ in steps:
        pass
    # Restart from the same checkpoint: only the new files are processed.
    run_to_completion(SR.review_flag_stream(spark, landing, target, ck, max_files_per_trigger=1))
    assert 0 < mid < reviews.count()
    assert bag(spark.read.parquet(target).collect()) == bag(M.flag_reviews(reviews).collect())


def test_idf_stream_equals_batch_fit(spark, odd):
    ws = new_workspace(spark, "test-stream-idf")
    reviews = tables.reviews(spark, odd)
    parts = land_in_parts(reviews, ws.path("parts"), 3)
    landing, out, ck = ws.path("landing"), ws.path("counts"), ws.path("ck")
    steps = staged_copy(spark, parts, landing)
    next(steps)
    run_to_completion(SR.idf_weight_stream(spark, landing, out, ck, max_files_per_trigger=1))
    for _ in steps:
        pass
    run_to_completion(SR.idf_weight_stream(spark, landing, out, ck, max_files_per_trigger=1))
    assert bag(SR.read_idf_weights(spark, out).collect()) == bag(TF.idf_table(reviews).collect())


def test_tfidf_stream_refits_on_seen_corpus(spark, small):
    ws = new_workspace(spark, "test-stream-tfidf")
    reviews = tables.reviews(spark, small)
    parts = land_in_parts(reviews, ws.path("parts"), 2)
    landing = ws.path("landing")
    for _ in staged_copy(spark, parts, landing):
        pass
    out, state, ck = ws.path("out"), ws.path("state"), ws.path("ck")
    run_to_completion(SR.tfidf_stream(spark, landing, out, state, ck, max_files_per_trigger=1))
    got = spark.read.parquet(out)
    # The last batch is weighted by the whole corpus: its entries equal the batch TF-IDF.
    last = got.agg(F.max("batch")).first()[0]
    assert last == 1
    batch_rows = got.where(F.col("batch") == last).drop("batch")
    last_reviews = spark.read.parquet(parts[1])
    want = TF.tfidf_entries(last_reviews, weights=TF.idf_table(reviews))
    assert bag(batch_rows.collect()) == bag(want.collect())
    assert read_batches(spark, out).count() == TF.bucket_term_counts(reviews).count()


def test_purchase_ingest_skips_redeliveries_and_survives_restart(spark, odd):
    ws = new_workspace(spark, "test-stream-ingest")
    lines = tables.purchase_file_lines(spark, odd)
    order = [F.col("file_date"), F.col("file_name"), F.col("line_number")]
    parts = land_in_parts(lines, ws.path("parts"), 3, order=order)
    landing = ws.path("landing")
    typed, quarantine, ck = ws.path("typed"), ws.path("quarantine"), ws.path("ck")
    steps = staged_copy(spark, parts, landing)
    next(steps)
    run_to_completion(SP.purchase_ingest_stream(spark, landing, typed, quarantine, ck, max_files_per_trigger=1))
    for _ in steps:
        pass
    run_to_completion(SP.purchase_ingest_stream(spark, landing, typed, quarantine, ck, max_files_per_trigger=1))
    got = read_batches(spark, typed)
    bad = read_batches(spark, quarantine)
    keys = lines.select("file_name", "line_number").distinct().count()
    # Each line key is kept once: valid in the typed table or quarantined.
    assert got.count() + bad.count() == keys
    assert got.select("file_name", "line_number").distinct().count() == got.count()
    # Every typed row is the typing of one delivery of its key.
    allowed = set(tuple(r) for r in V.typed_valid_lines(lines).collect())
    assert all(tuple(r) in allowed for r in got.collect())


def test_daily_amount_reports_late_lines(spark, medium):
    ws = new_workspace(spark, "test-stream-daily")
    out, ck = ws.path("daily"), ws.path("ck")
    run_to_completion(
        SP.daily_amount_stream(spark, tables.table_path(medium, "purchase_file_lines"), out, ck, allowed_lateness_days=3)
    )
    daily = read_latest_snapshot(spark, out)
    totals = daily.agg(F.sum("lines").alias("l"), F.sum("late_lines").alias("late")).first()
    lines = V.typed_valid_lines(
        V.dedupe_deliveries(tables.purchase_file_lines(spark, medium)), keep=("file_name", "line_number")
    ).where(F.col("invoice_date").isNotNull())
    assert totals["l"] + totals["late"] == lines.count()
    assert totals["late"] > 0


def test_customer_metrics_stream_equals_batch(spark, odd):
    ws = new_workspace(spark, "test-stream-metrics")
    purchases, reviews = tables.purchases(spark, odd), tables.reviews(spark, odd)
    p_parts = land_in_parts(purchases, ws.path("p_parts"), 3)
    r_parts = land_in_parts(reviews, ws.path("r_parts"), 2)
    p_land, r_land, out, ck = ws.path("p"), ws.path("r"), ws.path("out"), ws.path("ck")
    p_steps, r_steps = staged_copy(spark, p_parts, p_land), staged_copy(spark, r_parts, r_land)
    next(p_steps)
    next(r_steps)
    run_to_completion(SM.customer_metric_stream(spark, p_land, r_land, out, ck, max_files_per_trigger=1))
    for _ in p_steps:
        pass
    for _ in r_steps:
        pass
    run_to_completion(SM.customer_metric_stream(spark, p_land, r_land, out, ck, max_files_per_trigger=1))
    want = M.user_behaviour_metrics(purchases, M.flag_reviews(reviews))
    assert bag(SM.read_customer_metrics(spark, out).collect()) == bag(want.collect())
    compacted = SM.compact_totals(spark, out, ws.path("compacted"))
    assert compacted.count() == compacted.select("customer_id").distinct().count()
    assert bag(compacted.collect()) == bag(SM.latest_totals(spark, out).collect())


def test_compacted_changes_are_not_read_again(spark, odd):
    ws = new_workspace(spark, "test-compact")
    purchases, reviews = tables.purchases(spark, odd), tables.reviews(spark, odd)
    p_land, r_land, out, ck, compacted = (ws.path(x) for x in ("p", "r", "out", "ck", "compacted"))
    for part in range(3):
        purchases.where(f"pmod(xxhash64(*), 3) = {part}").write.mode("append").parquet(p_land)
        reviews.where(f"pmod(xxhash64(*), 3) = {part}").write.mode("append").parquet(r_land)
        run_to_completion(SM.customer_metric_stream(spark, p_land, r_land, out, ck, max_files_per_trigger=1))
        before = bag(SM.latest_totals(spark, out, compacted).collect())
        if part == 1:
            # A compaction that stopped before its mark leaves a folder that nobody reads.
            spark.range(3).write.parquet(compacted + "/totals-stopped")
        assert SM.compact_changes(spark, out, ck, compacted) and not SM.compact_changes(spark, out, ck, compacted)
        assert bag(SM.latest_totals(spark, out, compacted).collect()) == before == bag(SM.latest_totals(spark, out).collect())
    batch, folder = SM.last_compaction(spark, compacted)
    read = {path.rsplit("/", 2)[1] for path in SM.latest_totals(spark, out, compacted).inputFiles()}
    assert folder in read and batch == spark.read.parquet(out).agg(F.max("batch")).first()[0]
    plan = SM.latest_totals(spark, out, compacted)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch" in plan
    want = M.user_behaviour_metrics(purchases, M.flag_reviews(reviews))
    assert bag(SM.read_customer_metrics(spark, out, compacted).collect()) == bag(want.collect())


def test_late_redeliveries_are_skipped_and_old_first_deliveries_kept(spark, odd):
    ws = new_workspace(spark, "test-stream-late")
    line = tables.purchase_file_lines(spark, odd).where("quantity = '1'").limit(1)
    line = spark.createDataFrame(line.collect(), line.schema)
    batches = [
        line.union(line.withColumn("detail", F.lit("another delivery"))),
        line.withColumn("file_date", F.date_add("file_date", 32)),
        line.withColumns({"file_name": F.lit("late.csv"), "file_date": F.date_add("file_date", -60)}),
    ]
    typed, quarantine = ws.path("typed"), ws.path("quarantine")
    for batch in batches:
        batch.coalesce(1).write.mode("append").parquet(ws.path("landing"))
        run_to_completion(SP.purchase_ingest_stream(spark, ws.path("landing"), typed, quarantine, ws.path("ck")))
    assert read_batches(spark, typed).count() == 2


def test_invoice_alerts_do_not_depend_on_arrival(spark, small):
    """Latest invoices first, with a stop in between, gives what one run over all lines gives."""
    ws = new_workspace(spark, "test-stream-invoices")
    parts = land_in_parts(tables.purchase_file_lines(spark, small), ws.path("parts"), 3, order=[F.desc("file_date")])
    landing, out, ck = ws.path("landing"), ws.path("invoices"), ws.path("ck")
    for _ in staged_copy(spark, parts, landing):
        run_to_completion(SI.invoice_stream(spark, landing, out, ck))
    alerts = SI.read_invoice_alerts(spark, out)
    assert bag(alerts.collect()) == bag(stream_invoice_alerts(spark, small).collect())


def test_alert_compares_with_earlier_invoices_only(spark):
    rows = [(1, 5), (2, 0), (2, -7), (2, 5), (3, 5), (4, 15), (4, 16), (5, 70)]
    rows = ", ".join(f"(1, '{i}', timestamp_ntz'2024-01-0{day} 09:00', {amount}BD)" for i, (day, amount) in enumerate(rows))
    invoices = spark.sql(f"SELECT * FROM VALUES {rows} AS t(customer_id, invoice_number, invoice_date, amount)")
    got = {r.invoice_number: (r.earlier_invoices, int(r.earlier_amount), r.unusual) for r in SI.with_alerts(invoices).collect()}
    assert got == {
        "0": (0, 0, False), "1": (1, 5, False), "2": (1, 5, False), "3": (1, 5, False), "4": (2, 10, False),
        "5": (3, 15, False), "6": (3, 15, True), "7": (5, 46, True),
    }

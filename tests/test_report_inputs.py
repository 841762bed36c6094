"""Reports and checks have only those tables built that they read."""

from jewelbox.plans import jobs

REPORTS = ["unknown_product_impact", "top_products", "store_performance", "quality_report", "revenue_kpis",
           "freshness", "revenue_by_currency"]


def _results(spark, folder):
    results = {name: getattr(jobs, name)(spark, folder) for name in REPORTS}
    return {name: sorted(map(tuple, df.select(*[df[c].cast("string") for c in df.columns]).collect()), key=str)
            for name, df in results.items()}


def test_reports_build_no_mart_and_agree_with_the_stored_one(spark, small_dir):
    jobs.forget(spark, small_dir)
    alone = _results(spark, small_dir)
    assert "mart_sales_complete" not in vars(jobs._wh(spark, small_dir))
    jobs.forget(spark, small_dir)
    jobs.mart_sales_complete(spark, small_dir)
    assert _results(spark, small_dir) == alone

"""Tests for metric view definitions and queries."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from boardfoot import ALL_TIME, Metrics, MetricView, Period, open_metrics, open_star
from boardfoot.plans.gold import gold_fact_sales
from boardfoot.semantic.definition import (
    BUNDLED_DEFINITIONS,
    Filter,
    MetricError,
    bundled_metric_view,
)
from boardfoot.semantic.jobs import metric_view_adhoc_query, metrics_by_region
from boardfoot.semantic.registry import (
    register_metric_view,
    load_registered_metric_view,
)
from tests.samples import line, write_dimensions
from tests.support import (
    assert_same_rows,
    catalog_entry,
    write_feed_file,
    physical_plan,
    run_sql,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    landing = write_dimensions(tmp_path_factory.mktemp("metrics"))
    lines = [
        line(1),
        line(2, qty=90, net_price=20.0, cogs=19.0, on_time_flag=None, customer_id=2),
        line(3, region_id=2, net_price=0.0, order_date_key=20260104, on_time_flag=2),
        line(4, region_id=None, order_date_key=20240101, qty=1),
        line(5, order_date_key=20231231),
        line(6, order_date_key=0),
    ]
    write_feed_file(landing, "fact_sales", lines)
    return str(landing)


@pytest.fixture
def metrics(spark, folder):
    return open_metrics(spark, folder)


def definition(*measures, **overrides):
    return MetricView.from_dict(
        {
            "name": "trial",
            "source": "gold.fact_sales",
            "measures": measures,
            **overrides,
        }
    )


def test_sales_definition_has_expected_field_counts():
    view = bundled_metric_view("sales_metrics")
    assert (len(view.dimensions), len(view.measures)) == (9, 8)


@pytest.mark.parametrize(
    "name", sorted(path.stem for path in BUNDLED_DEFINITIONS.glob("*_metrics.yaml"))
)
def test_all_bundled_definition_fields_are_queryable(spark, awkward_feeds, name):
    metrics = open_metrics(spark, awkward_feeds, definition=name)
    result = metrics.query([field.name for field in metrics.view.dimensions]).toArrow()
    assert result.column_names == [
        field.column for field in (*metrics.view.dimensions, *metrics.view.measures)
    ]
    # In a multi-table definition, some measures are undefined when grouping by all dimensions.
    results = [result, metrics.query().toArrow()] if metrics.view.combines else [result]
    populated = {
        name
        for table in results
        for name in table.column_names
        if table[name].null_count < table.num_rows
    }
    assert populated == set(result.column_names)


def test_unknown_definition_error_lists_available_definitions(spark, folder):
    with pytest.raises(MetricError, match="inventory_metrics, logistics_metrics"):
        open_metrics(spark, folder, definition="weather_metrics")


@pytest.mark.parametrize("dimensions_fit", [True, False])
def test_production_metrics_join_product_and_calendar_dimensions(
    request, spark, awkward_feeds, dimensions_fit
):
    if not dimensions_fit:
        request.getfixturevalue("no_broadcasts")
    production = open_metrics(spark, awkward_feeds, definition="production_metrics")
    recent = (
        production.during(Period(date(2025, 1, 1)))
        .selecting({"Grade": ["A", None]})
        .knowing("Shift")
    )
    sql = """
        SELECT family, date_trunc('quarter', date)::DATE, count(*),
            sum(qty_produced + 0 * qty_input) / nullif(sum(qty_input + 0 * qty_produced), 0)
        FROM fact_production
        LEFT JOIN dim_calendar USING (date_key)
        LEFT JOIN (SELECT * FROM dim_product WHERE sku IS NOT NULL) USING (product_id)
        WHERE try_strptime(date_key::VARCHAR, '%Y%m%d') >= DATE '2025-01-01'
            AND coalesce(grade, 'A') = 'A' AND shift IS NOT NULL
        GROUP BY 1, 2
    """
    assert_same_rows(
        recent.query(["family", "Quarter"], ["Runs", "yield"]),
        run_sql(awkward_feeds, sql),
    )


def test_ratios_use_totals_and_return_zero_on_division_by_zero(metrics):
    expected = [
        ("Southeast", 19.0, 130 / 1900, 0.5),
        ("Cañón Sur", 0.0, 0.0, 0.0),
        (None, 10.0, 0.4, 1.0),
    ]
    assert_same_rows(
        metrics.query(
            ["Region"], ["asp", "Gross Margin Percent", "on_time_delivery_pct"]
        ),
        expected,
    )


def test_empty_input_returns_null_amounts_and_zero_counts(metrics):
    empty_metrics = metrics.selecting({"Region": "Atlantis"})
    assert empty_metrics.query().collect() == [
        (None, None, None, 0, 0, None, None, 0.0)
    ]
    assert empty_metrics.query(["Mill"]).isEmpty()


def test_names_columns_and_aliases_resolve_to_same_field(metrics):
    result_df = metrics.query(
        ["Order Name", "order date"],
        ["Total Net Sales", "NET_SALES", "total_net_sales"],
    )
    assert result_df.columns == ["order_date", "net_sales"]


def test_default_period_uses_as_of_date_and_can_be_overridden(spark, folder, metrics):
    def count_lines(filtered_metrics):
        return filtered_metrics.query([], ["Order Lines"]).first()[0]

    assert count_lines(metrics) == 4
    assert count_lines(open_metrics(spark, folder, as_of=date(2025, 12, 31))) == 5
    assert count_lines(open_metrics(spark, folder, as_of=date(2026, 1, 2))) == 3
    assert count_lines(metrics.during(Period(end=date(2024, 1, 1)))) == 1
    assert count_lines(metrics.during(ALL_TIME)) == 6


def test_selections_accept_scalars_lists_and_null(metrics):
    def collect_regions(selections):
        return {
            row[0]
            for row in metrics.selecting(selections).query(["Region"], []).collect()
        }

    assert collect_regions({"Region": [None, "Cañón Sur"]}) == {None, "Cañón Sur"}
    assert collect_regions({"Order Year": date(2025, 1, 1), "grade": "A"}) == {
        "Southeast"
    }
    assert (
        collect_regions({"Region": []})
        == collect_regions({"Region": "x' OR 'a' = 'a"})
        == set()
    )


def test_adhoc_query_with_all_clauses_matches_reference_sql(spark, awkward_feeds):
    result_df = metric_view_adhoc_query(
        spark,
        awkward_feeds,
        dimensions=["Mill", "family"],
        measures=["Order Lines", "units_sold"],
        selections={"Channel": ["Contract", "Online"]},
        where="qty < 100 AND `Order Quarter` != DATE '2025-10-01'",
        having="MEASURE(`Total Net Sales`) > 50",
        order_by=["order_lines DESC"],
        limit=7,
    )
    sql = """
        SELECT mill_name, family, count(*), sum(qty)::BIGINT
        FROM fact_sales
        JOIN dim_calendar ON date_key = order_date_key
        JOIN dim_channel USING (channel_id)
        LEFT JOIN dim_mill USING (mill_id)
        LEFT JOIN (SELECT * FROM dim_product WHERE sku IS NOT NULL) USING (product_id)
        WHERE qty BETWEEN 1 AND 99 AND net_price >= 0 AND cogs >= 0 AND channel_name IN ('Contract', 'Online')
            AND year >= 2024 AND (year, quarter) != (2025, 4)
        GROUP BY 1, 2 HAVING sum(net_price * qty) > 50
        ORDER BY 3 DESC, 1 NULLS LAST, 2 NULLS LAST LIMIT 7
    """
    assert result_df.collect() == [
        tuple(row.values()) for row in run_sql(awkward_feeds, sql).to_pylist()
    ]


def test_sql_can_mix_measures_dimensions_and_source_columns(metrics):
    statement = """
        WITH recent AS (
            SELECT Region, MEASURE(`Average Selling Price`) AS price, count(*) AS lines, min(`Order Month`) AS first
            FROM sales_metrics
            WHERE order_date >= date_sub(current_date(), 400) AND qty >= 10
            GROUP BY 1
        )
        SELECT *, '{braces}' AS text FROM recent ORDER BY price DESC;
    """
    assert metrics.sql(statement).collect() == [
        ("Southeast", 19.0, 2, date(2025, 3, 1), "{braces}"),
        ("Cañón Sur", 0.0, 1, date(2026, 1, 1), "{braces}"),
    ]


def test_sql_applies_default_period_and_declared_joins(spark, folder):
    customers = open_metrics(spark, folder, definition="customer_metrics")
    result_df = customers.sql(
        "SELECT segment, measure(order_lines) FROM customer_metrics GROUP BY ALL -- by segment"
    )
    assert_same_rows(result_df, [("Exporter", 3), (None, 1)])


def test_definition_supports_sql_source_and_relative_date_filter(
    spark, metrics, tmp_path
):
    spark.sql(
        "SELECT * FROM VALUES ('Rail', DATE '2025-12-30', 2.0D), ('Rail', DATE '2025-12-31', 6.0D),"
        " ('Rail', DATE '2025-01-01', 50.0D) AS t (carrier, shipped, days)"
    ).createOrReplaceTempView("shipments")
    definition_path = tmp_path / "transit.yaml"
    definition_path.write_text("""
        version: 0.1
        source: |
          SELECT s.carrier, s.shipped, s.days
          FROM shipments s
        joins: []
        filter: shipped >= DATEADD(day, -30, CURRENT_DATE())
        dimensions:
          - {name: "Carrier Name", expr: upper(carrier)}
        measures:
          - {name: "Spread", expr: "MEASURE(`Slowest Trip`) - MEASURE(`Typical Trip`)"}
          - {name: "Slowest Trip", expr: MAX(days)}
          - {name: "Typical Trip", expr: AVG(days)}
        """)
    result_df = metric_view_adhoc_query(
        spark, metrics.star, ["Carrier Name"], definition=str(definition_path)
    )
    assert result_df.first().asDict() == {
        "carrier_name": "RAIL",
        "spread": 2,
        "slowest_trip": 6,
        "typical_trip": 4,
    }


def test_non_rollup_measures_are_computed_from_source_for_each_grouping_set(metrics):
    view = definition(
        {"name": "Buyers", "expr": "count(DISTINCT customer_id)"},
        dimensions=[{"name": "Region", "expr": "region_name"}],
    )
    result_df = Metrics(view, metrics.star).breakdown({"all": [], "each": ["Region"]})
    regions = [("each", "Southeast", 2), ("each", "Cañón Sur", 1), ("each", None, 1)]
    assert_same_rows(result_df, [("all", None, 2), *regions])


@pytest.mark.parametrize("customers_fit", [True, False])
def test_customer_join_uses_latest_record_and_is_skipped_when_unused(
    request, metrics, customers_fit
):
    if not customers_fit:
        request.getfixturevalue("no_broadcasts")
    customers = Metrics(bundled_metric_view("customer_metrics"), metrics.star)
    assert_same_rows(
        customers.query(["segment"], ["order_lines"]), [("Exporter", 3), (None, 1)]
    )
    assert customers.selecting({"segment": "Exporter"}).query(
        [], ["units"]
    ).first() == (21,)
    assert customers.selecting({"segment": "Builder"}).query(
        [], ["units", "order_lines"]
    ).first() == (None, 0)
    assert_same_rows(customers.query(["segment"], []), [("Exporter",), (None,)])
    assert "dim_customer" not in physical_plan(customers.query(["Region"]))


def test_customer_names_are_not_exposed(metrics):
    customers = Metrics(bundled_metric_view("customer_metrics"), metrics.star)
    assert "customer_name" not in physical_plan(customers.query(["segment"]))
    with pytest.raises(AnalysisException):
        customers.where("customer.customer_name LIKE 'A%'").query()


@pytest.mark.parametrize(
    ("measures", "complaint"),
    [
        ([{"name": "a", "expr": "measure(missing) + 1"}], "no measure 'missing'"),
        ([{"name": "a", "expr": "measure(a)"}], "circular: a -> a"),
        (
            [
                {"name": "a", "expr": "measure(b)"},
                {"name": "b", "expr": "MEASURE(`A`)"},
            ],
            "circular: a -> b -> a",
        ),
        (
            [
                {"name": "Net Sales", "expr": "sum(x)"},
                {"name": "net_sales", "expr": "sum(y)"},
            ],
            "shares a name",
        ),
        ([{"name": "a", "expr": "avg(x)", "rollup": "avg"}], "rollup"),
    ],
)
def test_rejects_invalid_definitions(measures, complaint):
    with pytest.raises(MetricError, match=complaint):
        definition(*measures)


@pytest.mark.parametrize(
    "request_",
    [
        {"dimensions": ["Planet"]},
        {"measures": ["Region"]},
        {"measures": []},
        {"measures": ["asp"], "order_by": ["units"]},
    ],
)
def test_rejects_invalid_queries(metrics, request_):
    with pytest.raises(MetricError):
        metrics.query(**request_)


def test_registered_definition_is_documented_and_round_trips(spark, lakehouse, folder):
    register_metric_view(lakehouse, bundled_metric_view("customer_metrics"))

    view = load_registered_metric_view(lakehouse, "customer_metrics")
    assert view == bundled_metric_view("customer_metrics")
    assert Metrics(view, open_star(spark, folder)).query([], ["units"]).first() == (
        111,
    )
    table = lakehouse.table("semantic.customer_metrics")
    assert (catalog_entry(table).description, catalog_entry(table).tags) == (
        view.description,
        view.tags,
    )
    assert_same_rows(
        table.read().groupBy("kind").count(),
        [("dimension", 10), ("measure", 8), ("term", 3)],
    )
    with pytest.raises(FileNotFoundError):
        load_registered_metric_view(lakehouse, "unheard_of")


def test_lakehouse_reports_use_registered_definition(spark, lakehouse, folder):
    gold_fact_sales(spark, folder, lakehouse)
    assert metrics_by_region(spark, lakehouse).count() == 3

    one_year_filter = Filter(
        condition="qty < 50", date_column="order_date", trailing_months=12
    )
    register_metric_view(
        lakehouse, replace(bundled_metric_view("sales_metrics"), filter=one_year_filter)
    )

    regions_df = metrics_by_region(spark, lakehouse).select("region_name", "units")
    assert regions_df.collect() == [("Southeast", 10), ("Cañón Sur", 10)]

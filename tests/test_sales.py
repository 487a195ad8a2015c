"""Tests for the sales reports, with hand-computed results for ties, nulls and date boundaries."""

import math
from datetime import date, datetime

import pytest

from shelfwise.plans.measures import overflow_safe_totals
from shelfwise.plans.sales import channels, orders, parts, revenue, suppliers
from tests.support import assert_rows_equal, write_tables

REGIONS = [
    {"r_regionkey": key, "r_name": name}
    for key, name in enumerate(["ASIA", "AMERICA", "EUROPE"])
]
# Nations 1-2 are in Asia, 3-4 in America and 5-6 in Europe. Supplier/customer n is in nation n; key 7 is unmatched.
NATIONS = [
    {"n_nationkey": key, "n_name": f"N{key}", "n_regionkey": (key - 1) // 2}
    for key in range(1, 7)
]
SUPPLIERS = [
    {"s_suppkey": key, "s_name": f"S{key}", "s_nationkey": key, "s_acctbal": key - 2.0}
    for key in range(1, 8)
]
CUSTOMERS = [
    {
        "c_custkey": key,
        "c_name": f"C{key}",
        "c_nationkey": key,
        "c_acctbal": key - 2.0,
        "c_mktsegment": "BUILDING",
    }
    for key in range(1, 8)
]


def when(text):
    return text and datetime.fromisoformat(text)


def line(
    price=100,
    shipped="2000-06-01",
    order=1,
    part=1,
    supplier=1,
    quantity=1,
    discount=0,
    flag="N",
    **extra_cols,
):
    keys = {
        "l_orderkey": order,
        "l_partkey": part,
        "l_suppkey": supplier,
        "l_shipdate": when(shipped),
    }
    return {
        **keys,
        "l_extendedprice": price,
        "l_quantity": quantity,
        "l_discount": discount,
        "l_returnflag": flag,
        **extra_cols,
    }


def order(key, order_date="2000-01-01", customer=1, **extra_cols):
    return {
        "o_orderkey": key,
        "o_orderdate": when(order_date),
        "o_custkey": customer,
        **extra_cols,
    }


def part(key, part_type="T", brand="B", size=15, name="red"):
    return {
        "p_partkey": key,
        "p_type": part_type,
        "p_brand": brand,
        "p_size": size,
        "p_name": name,
    }


@pytest.fixture
def check(spark, tmp_path):
    def run(query, lines, expected, **tables):
        defaults = {
            "region": REGIONS,
            "nation": NATIONS,
            "supplier": SUPPLIERS,
            "customer": CUSTOMERS,
        }
        tables = {
            **defaults,
            "part": [part(1), part(2)],
            "orders": [order(1)],
            "lineitem": lines,
            **tables,
        }
        assert_rows_equal(query(spark, write_tables(tmp_path, **tables)), expected)

    return run


def test_pricing_summary_includes_entire_cutoff_day(check):
    lines = [
        line(100, "1998-09-02 23:59", quantity=2, discount=0.1, l_tax=0.5),
        line(None, "1990-01-01", quantity=4),
    ]
    lines += [line(shipped="1998-09-03"), line(shipped=None)]
    check(
        revenue.pricing_summary, lines, [("N", None, 6, 100, 90, 135, 3, 100, 0.05, 2)]
    )


def test_discount_band_bounds_are_inclusive(check):
    lines = [
        line(discount=0.01, quantity=24),
        line(discount=0.03),
        line(discount=0.03, quantity=25),
    ]
    lines += [
        line(discount=0.07, quantity=40),
        line(discount=0.05, quantity=24),
        line(discount=None),
    ]
    check(
        revenue.discount_revenue_bands,
        lines,
        [(1, 2000, 2, 4, 100, 1), (3, 2000, 1, 7, 100, 1)],
    )


def test_brand_size_revenue(check):
    lines = [
        line(quantity=11, discount=0.5),
        line(None, quantity=1),
        line(quantity=12),
        line(part=2, quantity=10),
    ]
    check(
        revenue.brand_size_revenue,
        lines,
        [(2, 50)],
        part=[part(1, "T", "Brand#12", 5), part(2, "T", "Brand#23", 11)],
    )


def test_promotion_share(check):
    lines = [
        line(25, "2000-01-31 23:59"),
        line(75, "2000-01-01", part=2),
        line(0, "2000-02-01", part=2),
        line(part=9),
    ]
    expected = [(date(2000, 1, 1), 100, 25, 25), (date(2000, 2, 1), 0, 0, None)]
    check(
        revenue.promotion_share,
        lines,
        expected,
        part=[part(1, "PROMO X"), part(2, "promo")],
    )


def test_nation_trade_volume(check):
    order_rows = [
        order(1, "1997-12-31 23:59"),
        order(2, "1998-01-01"),
        order(3, "1992-01-01", 2),
        order(4, "1995-01-01", 3),
    ]
    lines = [
        *(line(order=key) for key in (1, 1, 2, 3, 4)),
        line(supplier=3),
        line(supplier=None),
    ]
    expected = [("N1", "N1", 1997, True, 200), ("N1", "N2", 1992, False, 100)]
    check(revenue.nation_trade_volume, lines, expected, orders=order_rows)


def test_market_share_excludes_suppliers_without_nation(check):
    lines = [
        line(25),
        line(75, supplier=5),
        line(supplier=7),
        line(part=2),
        line(order=2),
    ]
    tables = {
        "orders": [order(1, "1995-01-01", 3), order(2, "1995-01-01", 1)],
        "part": [part(1, "ECONOMY"), part(2)],
    }
    check(
        revenue.supplier_nation_market_share,
        lines,
        [(1995, "N1", 25, 0.25), (1995, "N5", 75, 0.75)],
        **tables,
    )


def test_profit_uses_unit_costs_from_all_years(check):
    lines = [
        line(100, supplier=3, quantity=4),
        line(20, order=9, supplier=3, quantity=2),
        line(1, supplier=3, quantity=0),
    ]
    check(
        revenue.profit_by_nation_and_brand,
        lines,
        [(1998, "N3", "B", 101, 61)],
        orders=[order(1, "1998-12-31", 4)],
    )


def test_weeks_run_from_sunday_to_saturday(check):
    lines = [
        line(10, "2000-01-02"),
        line(30, "2000-01-08 23:59"),
        line(5, "2000-01-03"),
        line(1, "2000-01-09"),
    ]
    lines += [line(20, "2001-01-07"), line(10, "2001-01-13"), line(0, "2001-01-08")]
    check(
        revenue.weekday_sales_year_ratio,
        lines,
        [(date(2000, 1, 2), 0.5, None, None, None, None, None, 3)],
    )


def test_unshipped_orders_exclude_cutoff_day(check):
    order_rows = [order(1, "1995-03-14 23:59"), order(2, "1995-03-15")]
    lines = [
        line(shipped="1995-03-16"),
        line(shipped="1995-03-15 23:59"),
        line(order=2),
    ]
    check(
        orders.top_unshipped_orders,
        lines,
        [(1, when("1995-03-14 23:59"), 100)],
        orders=order_rows,
    )


def test_large_orders_require_quantity_above_300(check):
    lines = [
        line(quantity=301),
        line(quantity=None),
        line(order=2, quantity=300),
        line(order=3, quantity=400),
    ]
    expected = [(1, 1, "C1", when("2000-01-01"), None, 301, 2)]
    check(
        orders.large_orders,
        lines,
        expected,
        orders=[order(1), order(2), order(3, customer=99)],
    )


def test_shipping_delays_use_calendar_days(check):
    days = [
        "1999-12-01",
        "2000-01-31 23:59",
        "2000-02-01",
        "2000-03-01",
        "2000-03-02",
        "2000-05-01",
        None,
    ]
    order_rows = [order(1, "2000-01-01 23:00"), order(2)]
    lines = [line(shipped=day) for day in days]
    check(
        orders.shipping_delay_by_priority,
        lines,
        [(None, 2, 1, 2, 2, 1, 0, 1)],
        orders=order_rows,
    )


def test_customers_without_orders_are_counted(check):
    order_rows = [
        order(key, customer=customer)
        for key, customer in enumerate([1, 1, 2, 99, None])
    ]
    check(
        orders.customer_order_distribution,
        [],
        [(0, 5), (1, 1), (2, 1)],
        orders=order_rows,
    )


def test_idle_wealthy_customers_have_balance_strictly_above_mean(check):
    order_rows = [
        order(1, "2000-12-31 23:59", 6),
        order(2, None, 6),
        order(3, "2001-01-01", 7),
    ]
    check(orders.idle_wealthy_customers, [], [(6, 1, 4)], orders=order_rows)


def test_returned_item_ranking_breaks_ties_by_key_with_nulls_last(check):
    order_rows = [
        order(1, "2000-03-31", 2),
        order(2, "2000-01-01", 3),
        order(3, customer=1),
        order(4, customer=7),
    ]
    lines = [
        line(None if key == 3 else 100, order=key, flag="R") for key in (1, 2, 3, 4)
    ] + [line(order=2)]
    ranked = [
        (1, 2, "C2", "N2", 100),
        (2, 3, "C3", "N3", 100),
        (3, 1, "C1", "N1", None),
    ]
    check(
        orders.returned_item_customers,
        lines,
        [(date(2000, 1, 1), *row) for row in ranked],
        orders=order_rows,
    )


def test_returns_above_nation_average(check):
    lines = [
        line(price, order=key, flag="R")
        for key, price in enumerate([130, 120, 50, None])
    ]
    tables = {
        "orders": [order(key, customer=key) for key in range(4)],
        "customer": [{"c_custkey": key, "c_nationkey": 1} for key in range(4)],
    }
    check(
        orders.returns_above_group_average,
        [*lines, line(99, "2001-01-01", flag="R")],
        [(0, 1, 130, 100)],
        **tables,
    )


def test_big_baskets_have_eight_to_twelve_lines(check):
    lines = [line(order=size) for size in (7, 8, 12, 13) for _ in range(size)]
    check(
        orders.big_basket_customers,
        lines,
        [(1, "C1", 2, 12)],
        orders=[order(key) for key in (7, 8, 12, 13)],
    )


def test_split_orders_require_two_non_null_suppliers_and_no_returns(check):
    lines = [line(order=key) for key in (1, 2, 3)]
    lines += [
        line(supplier=2, flag=None),
        line(order=2, supplier=None),
        line(order=3, supplier=2, flag="R"),
    ]
    check(
        orders.split_orders_without_returns,
        lines,
        [(2000, 1, 200)],
        orders=[order(key) for key in (1, 2, 3)],
    )


def test_repurchase_must_be_later_and_within_next_six_months(check):
    days = [
        "2000-01-15",
        "2000-01-15 23:00",
        "2000-07-31 23:59",
        "2000-08-01",
        "1999-12-31",
    ]
    lines = [line(10, order=0, flag="R")] * 2 + [
        line(order=1, flag=None),
        line(None, order=2),
        line(order=3),
    ]
    lines += [
        line(order=4, flag="R"),
        line(order=0, part=2, flag="R"),
        line(order=1, part=2),
    ]
    order_rows = [order(key, day) for key, day in enumerate(days)]
    check(
        orders.returned_then_rebought,
        lines,
        [(1, 1, 2, 1, 20, None)],
        orders=order_rows,
    )


def test_small_quantities_are_strictly_below_one_fifth_of_mean(check):
    lines = [line(70, quantity=quantity) for quantity in (1, 2, 27, None)]
    check(
        parts.small_quantity_revenue, lines, [(1, 10)], part=[part(1, brand="Brand#23")]
    )


def test_consecutive_volatile_months_span_year_boundary(check):
    lines = [
        line(shipped=day, quantity=n)
        for day in ("1999-12-31", "2000-01-01", "2000-03-01")
        for n in (0, 4)
    ]
    check(
        parts.volatile_demand_months,
        lines,
        [(1, date(1999, 12, 1), 2, math.sqrt(2), 2, math.sqrt(2))],
    )


def test_monthly_deviation_lag_and_lead_span_years(check):
    lines = [
        line(7, "1997-05-01"),
        line(50, "1999-01-31"),
        line(100, "1999-04-01"),
        line(150, "1999-12-31"),
    ]
    expected = [
        ("T", "B", date(1999, 1, 1), 50, 100, 7, 100),
        ("T", "B", date(1999, 12, 1), 150, 100, 100, None),
    ]
    check(parts.monthly_sales_deviation, lines, expected)


def test_best_and_worst_parts_break_ties_by_lowest_key(check):
    lines = [line(), line(None), line(50, part=2), line(150, part=2), line(part=9)]
    check(
        parts.best_and_worst_parts,
        lines,
        [(n, n, "red", 100, n, "red", 100) for n in (1, 2)],
    )


def test_rollup_distinguishes_null_values_from_subtotals(check):
    lines = [line(), line(None), line(part=2), line(shipped="2001-01-01")]
    expected = [
        (0, "T", None, 1, 100, 1),
        (0, "T", None, 2, 100, 1),
        (1, "T", None, None, 200, 1),
    ]
    expected += [(2, "T", None, None, 200, 1), (3, None, None, None, 200, 1)]
    check(
        parts.ranked_sales_rollup,
        lines,
        expected,
        part=[part(1, brand=None), part(2, brand=None)],
    )


def test_part_share_of_type(check):
    lines = [
        line(25, "1999-01-01"),
        line(75, "1999-12-31 23:59", part=2),
        line(shipped="2000-01-01"),
    ]
    check(parts.part_share_of_type, lines, [("T", 1, 25, 25), ("T", 2, 75, 75)])


def test_cheapest_supplier_keeps_all_ties_in_region(check):
    lines = [
        line(5, supplier=5),
        line(9, supplier=5),
        line(5, supplier=6),
        line(1),
        line(None, part=2, supplier=5),
    ]
    check(
        suppliers.cheapest_supplier,
        lines,
        [(1, 5, "S5", "N5", 3, 5), (1, 6, "S6", "N6", 4, 5)],
    )


def test_top_suppliers_tie_after_rounding(check):
    lines = [
        line(0.1, "1996-01-01"),
        line(0.2, "1996-03-31 23:59"),
        line(0.3, "1996-02-01", supplier=2),
    ]
    lines += [line(9, "1996-04-01", supplier=3), line(9, "1996-02-01", supplier=99)]
    check(suppliers.top_supplier, lines, [(1, "S1", 0.3), (2, "S2", 0.3)])


def test_important_parts_threshold_is_per_nation(check):
    lines = [
        line(1000, quantity=4),
        line(2000, quantity=16),
        line(1, part=2),
        line(1, part=2, supplier=2),
        line(supplier=7),
    ]
    check(suppliers.important_stock_parts, lines, [("N1", 1, 20_000), ("N2", 2, 1)])


def test_supplier_counts_exclude_only_known_negative_balances(check):
    lines = [line(supplier=key) for key in (1, 2, 2, 99, None)] + [
        line(part=2, supplier=2)
    ]
    check(
        suppliers.supplier_counts_by_part_kind,
        lines,
        [("B", None, 49, 2)],
        part=[part(1, None, size=49), part(2)],
    )


def test_overstock_exceeds_half_of_shipped_quantity(check):
    lines = [line(shipped="1996-12-31", supplier=key, quantity=10) for key in (1, 2)]
    lines += [
        line(supplier=key, quantity=n, l_linestatus="O")
        for key, n in ((1, 6), (2, 5), (3, 50))
    ]
    check(suppliers.overstocked_suppliers, lines, [(1, "S1", "N1", 1)])


def test_sole_returning_supplier_requires_another_supplier_without_returns(check):
    lines = [line(order=key, flag="R") for key in (1, 1, 2, 3)] + [
        line(supplier=None, flag="R")
    ]
    lines += [
        line(supplier=2, flag=None),
        line(order=2, supplier=None),
        line(order=3, supplier=2, flag="R"),
    ]
    finished_orders = [order(key, o_orderstatus="F") for key in (1, 2, 3)]
    check(
        suppliers.sole_returning_suppliers,
        lines,
        [(1, "S1", 2)],
        orders=finished_orders,
    )


def test_web_growth_must_exceed_store_growth(check):
    sales = [(0, 10, 10), (1, 20, 30), (2, 40, 60)]
    lines = [
        line(price, order=key, flag=flag)
        for key, *prices in sales
        for flag, price in zip("AN", prices)
    ]
    yearly_orders = [order(key, f"200{key}-12-31") for key in range(3)]
    check(
        channels.channel_growth_customers,
        lines,
        [(1, 2000, 2, 3)],
        orders=yearly_orders,
    )


def test_channel_overlap_groups_by_calendar_day(check):
    order_rows = [
        order(1),
        order(2, "2000-01-01 23:59"),
        order(3, "2000-01-02"),
        order(4, None),
        order(5, "2000-05-05"),
    ]
    lines = [line(order=key, flag=flag) for key, flag in enumerate("ANRAx", start=1)]
    check(
        channels.channel_overlap_counts,
        lines,
        [(True, True, False, 1), (False, False, True, 1)],
        orders=order_rows,
    )


def test_cumulative_web_lead_requires_sales_in_both_channels(check):
    lines = [
        line(30, "2000-01-01"),
        line(10, "2000-01-02", flag="A"),
        line(20, "2000-01-03", flag="A"),
    ]
    check(
        channels.cumulative_channel_lead,
        [*lines, line(9, "1999-12-31")],
        [(1, date(2000, 1, 2), 30, 10)],
    )


def test_channel_rollup_includes_only_parts_sold_in_all_channels(check):
    lines = [
        line(300, "2001-11-30"),
        line(10, "2001-11-01", flag="A"),
        line(10, "1999-01-01", flag="R"),
    ]
    totals = [
        (0, "web", "T", "B"),
        (1, "web", "T", None),
        (2, "web", None, None),
        (3, None, None, None),
    ]
    check(
        channels.cross_channel_rollup,
        [*lines, line(400, "2001-11-05", part=2)],
        [(*row, 300, 1) for row in totals],
    )


def test_store_customers_who_also_bought_remotely(check):
    lines = [
        line(flag="A"),
        line(flag="R"),
        line(),
        line(order=2, flag="A"),
        line(shipped="2001-01-01", order=2),
    ]
    check(
        channels.store_and_remote_customers,
        lines,
        [("BUILDING", 1, -1)],
        orders=[order(1), order(2, customer=2)],
    )


def test_totals_are_null_only_if_final_sum_overflows(check):
    large_amount = 81 * 10**16
    lines = [line(9e7, quantity=9e7, discount=None)] * 12 + [
        line(-9e7, quantity=9e7, discount=2)
    ] * 11
    lines += [line(9e7, supplier=2, quantity=9e7, discount=1)] * 12 + [
        line(-0.125, supplier=3, discount=0.5)
    ] * 2
    expected = [
        (1, None, 23, large_amount, None, True, large_amount / 23, None),
        (2, None, 12, None, None, True, float(large_amount), 0),
    ]
    expected += [
        (3, None, 2, -26, 338, False, -13, 0.25),
        (None, None, 0, None, None, False, None, 1),
    ]
    check(overflow_safe_totals, [*lines, line(math.nan, supplier=None)], expected)

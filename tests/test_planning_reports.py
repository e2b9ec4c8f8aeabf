"""Baskets, best products, forecast, sales mart, restatements and buyers behind customer ids."""

from __future__ import annotations

import datetime as dt
import os
import unicodedata
from collections import defaultdict

import pytest

from shopframe.operators.components import smallest_reachable
from shopframe.plans import assortment, forecast, history, identities, mart, restatements
from shopframe.sources import schemas
from shopframe.sources.model import RetailModel, as_model
from tests.compare import duck_rows, rows_match, spark_rows

REPORTS = [
    (assortment.products_bought_together, assortment.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (assortment.best_products_per_state, assortment.BEST_PRODUCTS_PER_STATE_SQL),
    (forecast.forecast_category_sales, forecast.FORECAST_CATEGORY_SALES_SQL),
    (mart.build_sales_mart, mart.BUILD_SALES_MART_SQL),
    (history.product_category_history, history.PRODUCT_CATEGORY_HISTORY_SQL),
    (restatements.closed_month_restatements, restatements.CLOSED_MONTH_RESTATEMENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("report,sql", REPORTS, ids=[r[0].__name__ for r in REPORTS])
def test_report_matches_sql(spark, data_dir, folder, report, sql):
    root = os.path.join(data_dir, folder)
    df = report(spark, root)
    cols, want = duck_rows(root, sql)
    assert df.columns == cols
    ok, why = rows_match(spark_rows(df), want)
    assert ok, why


def model_of(spark, **tables):
    """A model with the given rows; tables not given are empty."""
    return RetailModel(**{role: spark.createDataFrame(tables.get(role, []), schemas.SCHEMAS[role])
                          for role in schemas.ROLES})


def order(number, date=dt.date(2024, 5, 31), customer=None):
    return (f"O{number}", date, None, None, customer)


def line(row_id, number, product, sales=None, profit=None, place=None):
    return (row_id, f"O{number}", product, place, sales, None, None, profit)


def test_pairs_count_baskets_not_lines(spark):
    model = model_of(
        spark, orders=[order(1), order(1), order(2), order(3), order(4)],
        lines=[line(1, 1, "B"), line(2, 1, "A"), line(3, 1, "A"), line(4, 2, "A"), line(5, 2, "B"), line(6, 3, "A"),
               line(7, 4, None), line(8, 9, "A"), line(9, 9, "B")])   # order 9 has no header, order 4 no product
    assert spark_rows(assortment.products_bought_together(spark, model, 2)) == [("A", "B", 3, 2, 2, 2 * 3 / (3 * 2))]
    assert spark_rows(assortment.products_bought_together(spark, model, 3)) == []


def test_a_large_basket_in_pieces_gives_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(assortment, "BASKET_PIECE", 3)
    baskets = spark.createDataFrame([("O1", f"P{i:02d}") for i in range(20)] + [("O2", "P00"), ("O2", "P01")],
                                    "order_id string, product_id string")
    pairs = spark_rows(assortment.product_pairs(baskets))
    want = [(f"P{a:02d}", f"P{b:02d}") for b in range(20) for a in range(b)] + [("P00", "P01")]
    assert sorted(pairs) == sorted(want)


def test_best_products_break_ties_by_id_and_end_with_unknown_profit(spark):
    model = model_of(
        spark, locations=[(1, None, None, "S", None), (2, None, None, "S", None), (3, None, None, None, None)],
        products=[("A", "x", None, None), ("A", "a", None, None), ("B", None, None, None), ("C", "c", None, None)],
        lines=[line(1, 1, "B", 5.0, 1.0, 1), line(2, 1, "A", 5.0, 0.5, 1), line(3, 1, "A", 5.0, 0.5, 2),
               line(4, 1, "C", 2.0, None, 2), line(5, 1, "A", 1.0, -1.0, 3), line(6, 1, "new", 1.0, 9.0, 1),
               line(7, 1, "A", 1.0, 9.0, 77)])
    best = sorted(spark_rows(assortment.best_products_per_state(spark, model)), key=repr)
    assert best == sorted([("S", 1, "A", "a", 10.0, 1.0), ("S", 2, "B", None, 5.0, 1.0), ("S", 3, "C", "c", 2.0, None),
                           (None, 1, "A", "a", 1.0, -1.0)], key=repr)
    assert len(spark_rows(assortment.best_products_per_state(spark, model, 1))) == 2


@pytest.mark.parametrize("last_day,first_month", [(dt.date(2024, 5, 31), (2024, 6)), (dt.date(2024, 5, 30), (2024, 5))])
def test_forecast_starts_after_the_last_full_month(spark, last_day, first_month):
    model = model_of(
        spark, products=[("A", None, "Tea", None), ("B", None, None, None)],
        orders=[order(1, last_day), order(2, dt.date(2024, 3, 1)), order(3, dt.date(2023, 3, 9)), order(4, None)],
        lines=[line(1, 2, "A", 30.0), line(2, 3, "A", 10.0), line(3, 4, "B", 5.0)])
    rows = {(r.category, r.year, r.month): r[3:] for r in forecast.forecast_category_sales(spark, model).collect()}
    assert len(rows) == 24 and min((y, m) for _, y, m in rows) == first_month
    assert rows["Tea", 2025, 3] == (30.0, 3.0, 90.0)
    assert rows["Tea", 2025, 2] == (0.0, 3.0, 0.0)
    assert rows[None, 2025, 3] == (0.0, None, None)   # its only line is undated


def test_forecast_without_dates_is_empty(spark):
    model = model_of(spark, products=[("A", None, "Tea", None)], orders=[order(1, None)], lines=[line(1, 1, "A", 1.0)])
    assert spark_rows(forecast.forecast_category_sales(spark, model)) == []


def test_a_class_may_return_and_days_do_not_hide_changes(spark):
    catalog = spark.createDataFrame([("P", "n", "B", "b"), ("P", "m", "A", None), ("Q", None, None, "x"), ("R", None, "A", "a")], schemas.PRODUCTS)
    at = lambda day, hour: dt.datetime(2024, 5, day, hour)
    rows = [("P", "A", "b", 1, at(1, 1)), ("P", "C", "c", 1, at(1, 2)), ("P", "C", "c", 2, at(2, 1)), ("P", "A", "b", 2, at(2, 3)),
            ("P", None, "z", 3, at(3, 1)), ("P", "Z", "z", 1, at(4, 1)), ("P", "D", "d", 2, at(4, 1)), ("Q", None, "x", 1, at(1, 1))]
    extract = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)],
                                    "product_id string, category string, sub_category string, batch_no int, received_at timestamp, row_id long")
    assert sorted(spark_rows(history.category_versions(catalog, extract))) == [
        ("P", 1, "A", "b", None, at(1, 2)), ("P", 2, "C", "c", at(1, 2), at(2, 3)), ("P", 3, "A", "b", at(2, 3), at(4, 1)),
        ("P", 4, "D", "d", at(4, 1), None), ("R", 1, "A", "a", None, None)]


def grouped(pairs):
    """Smallest reachable node of each node, by plain union-find."""
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in root}


def test_components_of_chains_rings_and_stars(spark):
    links = [(f"c{i:02d}", f"c{i + 1:02d}") for i in range(30)]           # a long chain
    links += [(f"r{i}", f"r{(i * 3 + 1) % 10}") for i in range(10)]        # tangled links
    links += [("s5", f"s{i}") for i in range(9)] + [("x", "x"), ("é", "e")]
    found = dict(spark_rows(smallest_reachable(spark.createDataFrame(links, "a string, b string"))))
    assert found == grouped([p for p in links if p[0] != p[1]])
    assert spark_rows(smallest_reachable(spark.createDataFrame([], "a string, b string"))) == []


def buyers_by_hand(model):
    """Buyers from all pairs of ids, compared one by one."""
    names, places = defaultdict(set), defaultdict(set)
    for c in model.customers.collect():
        if c.customer_name and c.customer_name.split():
            names[c.customer_id].add(" ".join(unicodedata.normalize("NFC", c.customer_name).lower().split()))
    orders = defaultdict(set)
    for o in model.orders.collect():
        orders[o.order_id].add(o.customer_id)
    for r in model.lines.where("postal_code IS NOT NULL").collect():
        for c in orders.get(r.order_id, ()):
            places[c].add(r.postal_code)
    ids = sorted({c.customer_id for c in model.customers.collect()})
    known = [i for i in ids if i in names and i in places]
    roots = grouped([(a, b) for n, a in enumerate(known) for b in known[:n] if names[a] & names[b] and places[a] & places[b]])
    buyers = {i: roots.get(i, i) for i in ids}
    return sorted((i, b, list(buyers.values()).count(b)) for i, b in buyers.items())


def test_buyers_match_a_comparison_of_all_ids(spark, data_dir):
    model = as_model(spark, os.path.join(data_dir, "odd"))
    found = sorted(spark_rows(identities.resolve_customer_identities(spark, model)))
    assert found == buyers_by_hand(model) and any(n > 1 for _, _, n in found)


def test_buyers_are_chained_through_names_and_places(spark):
    # Invented people. C1-C2 share a name and place 1, C2-C3 another name of C2 and place 2.
    customers = [("C1", "Zoé  ADAMS"), ("C2", " zoé adams "), ("C2", "Zoe Berg"), ("C3", "zoe berg"),
                 ("C4", "Zoe Berg"), ("C5", None), ("C6", None), ("C7", "  "), ("C8", "")]
    places = {"C1": [1], "C2": [1, 2], "C3": [2], "C4": [3], "C5": [1], "C6": [1], "C7": [1], "C8": [1]}
    visits = [(c, p) for c, ps in places.items() for p in ps]
    model = model_of(spark, customers=[(*c, None) for c in customers],
                     orders=[order(i, customer=c) for i, (c, _) in enumerate(visits)],
                     lines=[line(i, i, None, place=p) for i, (_, p) in enumerate(visits)])
    found = sorted(spark_rows(identities.resolve_customer_identities(spark, model)))
    assert found == [("C1", "C1", 3), ("C2", "C1", 3), ("C3", "C1", 3)] + [(f"C{i}", f"C{i}", 1) for i in range(4, 9)]

"""A small hand-made store: namesakes, NULL keys, zero sales, empty orders.

All names, places and figures are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from shopframe.sources import schemas

D = dt.date
FLAT = [
    # row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment,
    # country, city, state, postal_code, region, product_id, category, sub_category, product_name,
    # sales, quantity, discount, profit
    (1, "O1", D(2023, 1, 1), D(2023, 1, 4), "Standard", "C1", "Alex Kim", "Consumer", "US", "Albany",
     "New York", 12207, "East", "P1", "Technology", "Phones", "Phone B", 100.0, 2, 0.0, 30.0),
    (2, "O1", D(2023, 1, 1), D(2023, 1, 4), "Standard", "C1", "Alex Kim", "Consumer", "US", "Albany",
     "New York", 12207, "East", "P1", "Technology", "Telephony", "Phone A", 50.0, 1, 0.1, 10.0),
    (3, "O2", D(2023, 3, 31), D(2023, 4, 4), "Standard", "C1", "Alex Kim", "Consumer", "US", "Fresno",
     "California", 93650, "West", "P2", "Furniture", "Chairs", "Chair", 200.0, 4, 0.3, -50.0),
    (4, "O3", D(2023, 4, 1), D(2023, 4, 1), "Express", "C2", "Alex Kim", "Corporate", "US", "Clovis",
     "California", 93650, "West", "P1", "Technology", "Phones", "Phone B", 80.0, 1, 0.0, 20.0),
    (5, "O3", D(2023, 4, 1), D(2023, 4, 1), "Express", "C2", "Alex Kim", "Corporate", "US", "Clovis",
     "California", 93650, "West", "P2", "Furniture", "Chairs", "Chair", 120.0, 2, 0.2, -20.0),
    (6, "O4", D(2024, 1, 15), D(2024, 1, 12), "Express", "C3", "Sam Roy", "Consumer", "US", "Austin",
     "Texas", 73301, "Central", "P3", "Samples", "Promo", "Sticker", 0.0, 1, 1.0, -5.0),
    (7, "O5", D(2024, 12, 31), None, "Freight", "C3", "Sam Roy", "Consumer", "US", "Stowe",
     "Vermont", None, "East", "P2", "Furniture", "Chairs", "Chair", 250.0, 5, 0.0, 75.0),
    (8, "O5", D(2024, 12, 31), None, "Freight", "C3", "Sam Roy", "Consumer", "US", "Stowe",
     "Vermont", None, "East", None, None, None, None, 40.0, 3, 0.0, 8.0),
]
RECEIVED = dt.datetime(2025, 1, 2, 8, 0, 0)


def flat_extract(spark: SparkSession):
    rows = [r + (1, RECEIVED) for r in FLAT]
    return spark.createDataFrame(rows, schemas.EXTRACT)

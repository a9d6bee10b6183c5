"""A small hand-written dataset with known answers, written as raw Parquet tables.

Runners, menu names, recipes and ratings are a known small example; the other rows are
made up for the tests: two menu items, twelve ingredients, ten
orders over thirteen lines and a delivery log with placeholder texts, unit
suffixes, pickups recorded one year early and a NULL cancellation.
"""

import datetime as dt
import os
import tempfile

from slicewise.sources.schemas import RAW_SCHEMAS

T = dt.datetime

TOPPINGS = [
    (1, "Bacon"), (2, "Basil"), (3, "Beef"), (4, "Cheese"), (5, "Garlic"), (6, "Mushroom"),
    (7, "Olives"), (8, "Ham"), (9, "Peppers"), (10, "Salami"), (11, "Spinach"), (12, "Blue Cheese"),
]

CUSTOMER_ORDERS = [
    (1, 101, 1, None, None, T(2021, 1, 1, 18, 0, 0)),
    (2, 101, 1, "null", "null", T(2021, 1, 1, 19, 0, 0)),
    (2, 101, 1, "null", "null", T(2021, 1, 1, 19, 0, 0)),
    (3, 102, 2, None, "NaN", T(2021, 1, 2, 23, 55, 0)),
    (4, 103, 1, "4", None, T(2021, 1, 4, 13, 0, 0)),
    (4, 103, 2, "4, 6", None, T(2021, 1, 4, 13, 0, 0)),
    (5, 104, 1, "12", "1", T(2021, 1, 8, 20, 0, 0)),
    (6, 101, 2, "null", "null", T(2021, 1, 8, 21, 0, 0)),
    (7, 105, 2, "null", "1, 4", T(2021, 1, 8, 21, 15, 45)),
    (8, 102, 1, "4", "4", T(2021, 1, 9, 23, 55, 2)),
    (9, 103, 1, "4", "1, 5", T(2021, 1, 17, 11, 0, 0)),
    (10, 104, 1, None, None, T(2021, 1, 11, 18, 35, 20)),
    (10, 104, 1, "2, 6", "1, 10", T(2021, 1, 11, 18, 35, 20)),
]

RUNNER_ORDERS = [
    (1, 1, "01-01-2021 18:10:00", "20km", "32 minutes", " "),
    (2, 1, "01-01-2021 19:10:00", "20km", "27 minutes", " "),
    (3, 1, "03-01-2021 00:15:00", "13.4km", "20 mins", "NaN"),
    (4, 2, "04-01-2021 13:30:00", "18", "36", "NaN"),
    (5, 3, "08-01-2021 20:12:00", "8", "16", None),
    (6, 3, "null", "null", "null", "Kitchen cancelled"),
    (7, 2, "08-01-2020 21:30:45", "25km", "25mins", "null"),
    (8, 2, "10-01-2020 00:15:02", "23.4 km", "15 minutes", "null"),
    (9, 4, "null", "null", "null", "Customer cancelled"),
    (10, 1, "11-01-2020 18:50:20", "10km", "10minutes", "null"),
]

TABLES = {
    "runners": [(1, dt.date(2021, 1, 1)), (2, dt.date(2021, 1, 3)), (3, dt.date(2021, 1, 8)), (4, dt.date(2021, 1, 15))],
    "pizza_names": [(1, "Meat Lovers"), (2, "Vegetarian")],
    "pizza_recipes": [(1, "1, 2, 3, 4, 5, 6, 8, 10"), (2, "4, 6, 7, 9, 11, 12")],
    "pizza_toppings": TOPPINGS,
    "customer_orders": CUSTOMER_ORDERS,
    "runner_orders": RUNNER_ORDERS,
    "runner_rating": [(1, 101, 1, 4), (1, 101, 2, 3), (1, 102, 3, 5), (2, 103, 4, 5), (2, 105, 7, 3), (2, 102, 8, 2)],
    "rating_submissions": [],
    "delivery_fixes": [],
    "menu_changes": [],
}


def write_golden(spark) -> str:
    root = tempfile.mkdtemp(prefix="slicewise-golden-")
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root

"""Declared schemas of the raw source tables.

Nothing is inferred: every source is read with one of these schemas so that a
value that does not fit its type fails the read instead of being altered.
Placeholder texts such as ``'null'`` or ``'NaN'`` stay text at this layer.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CUSTOMER_ORDERS = _schema(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("pizza_id", IntegerType()),
    ("exclusions", StringType()),
    ("extras", StringType()),
    ("order_time", TimestampNTZType()),
)

RUNNER_ORDERS = _schema(
    ("order_id", LongType()),
    ("runner_id", LongType()),
    ("pickup_time", StringType()),
    ("distance", StringType()),
    ("duration", StringType()),
    ("cancellation", StringType()),
)

RUNNERS = _schema(("runner_id", LongType()), ("registration_date", DateType()))

PIZZA_NAMES = _schema(("pizza_id", IntegerType()), ("pizza_name", StringType()))

PIZZA_RECIPES = _schema(("pizza_id", IntegerType()), ("toppings", StringType()))

PIZZA_TOPPINGS = _schema(("topping_id", IntegerType()), ("topping_name", StringType()))

RUNNER_RATING = _schema(
    ("runner_id", LongType()),
    ("customer_id", LongType()),
    ("order_id", LongType()),
    ("rating", IntegerType()),
)

RATING_SUBMISSIONS = _schema(
    ("submission_id", LongType()),
    ("order_id", LongType()),
    ("runner_id", LongType()),
    ("customer_id", LongType()),
    ("rating", IntegerType()),
    ("submitted_at", TimestampNTZType()),
)

DELIVERY_FIXES = _schema(
    ("fix_id", LongType()),
    ("order_id", LongType()),
    ("column_name", StringType()),
    ("new_value", StringType()),
    ("fixed_at", TimestampNTZType()),
)

MENU_CHANGES = _schema(
    ("change_id", LongType()),
    ("changed_at", TimestampNTZType()),
    ("action", StringType()),
    ("pizza_id", IntegerType()),
    ("pizza_name", StringType()),
    ("toppings", StringType()),
)

INGREDIENT_COSTS = _schema(("topping_id", LongType()), ("cost_per_portion", DoubleType()))

RUNNER_SHIFTS = _schema(
    ("runner_id", LongType()), ("shift_start", TimestampNTZType()), ("shift_end", TimestampNTZType())
)

RAW_SCHEMAS = {
    "customer_orders": CUSTOMER_ORDERS,
    "runner_orders": RUNNER_ORDERS,
    "runners": RUNNERS,
    "pizza_names": PIZZA_NAMES,
    "pizza_recipes": PIZZA_RECIPES,
    "pizza_toppings": PIZZA_TOPPINGS,
    "runner_rating": RUNNER_RATING,
    "rating_submissions": RATING_SUBMISSIONS,
    "delivery_fixes": DELIVERY_FIXES,
    "menu_changes": MENU_CHANGES,
    "ingredient_costs": INGREDIENT_COSTS,
    "runner_shifts": RUNNER_SHIFTS,
}

# Declared NOT NULL columns; a raw row with NULL in one of them is quarantined.
NOT_NULL = {
    "customer_orders": ("customer_id", "pizza_id", "order_time"),
    "runner_orders": ("order_id",),
    "runners": ("runner_id", "registration_date"),
    "pizza_names": (),
    "pizza_recipes": (),
    "pizza_toppings": (),
}

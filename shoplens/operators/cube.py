"""Sales summed over every mix of a day's hours, age bands, genders and provinces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.shares import percent
from shoplens.operators.search import AGE_BANDS, GENDER_NAMES, MONEY

ATTRIBUTES = ["hour", "age_band", "gender", "province"]
#: Stands for any value of an attribute, and for one that is null.
ALL, UNKNOWN = "all", "unknown"


def sales_cube(wide: DataFrame) -> DataFrame:
    """Per day and mix of attributes, each one value or ``all``: lines, distinct orders and buyers, and amount.

    Lines are first summed per order, so that a busy account and the sixteen
    groupings multiply orders, not lines.
    """
    age, gender = F.col("user_age"), F.col("user_gender")
    band = F.when(age < 20, AGE_BANDS[0]).when(age < 30, AGE_BANDS[1]).when(age >= 30, AGE_BANDS[2])
    values = {
        "hour": F.col("create_hour"), "age_band": band, "province": F.col("province_id").cast("string"),
        "gender": F.when(gender == "M", GENDER_NAMES[0]).when(gender.isNotNull(), GENDER_NAMES[1]),
    }
    named = [F.coalesce(values[a], F.lit(UNKNOWN)).alias(a) for a in ATTRIBUTES]
    per_order = wide.select("create_date", *named, "order_id", "user_id", "split_total_amount").groupBy("create_date", *ATTRIBUTES, "order_id", "user_id").agg(
        F.count("*").alias("lines"), F.sum("split_total_amount").alias("amount")
    )
    cells = ", ".join(f"IF(grouping({a}) = 1, '{ALL}', {a}) AS {a}" for a in ATTRIBUTES)
    return wide.sparkSession.sql(
        f"""SELECT create_date, {cells}, sum(lines) AS lines, count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS buyers,
                   CAST(sum(amount) AS {MONEY}) AS amount
            FROM {{per_order}} GROUP BY create_date, CUBE({", ".join(ATTRIBUTES)})""",
        per_order=per_order,
    )


def day_charts(cube: DataFrame, date: str) -> DataFrame:
    """The age and gender charts of a whole day as ``chart, name, value, total``, from the cube's sums alone: always five rows.

    Each chart divides by the amount of the lines whose buyer's age or gender is known; ``total`` counts all lines.
    """
    everywhere = cube.where((F.col("create_date") == date) & (F.col("hour") == ALL) & (F.col("province") == ALL))

    def total(condition, column: str = "amount"):
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))

    sums, charts = [total((F.col("age_band") == ALL) & (F.col("gender") == ALL), "lines").alias("total")], []
    for chart, column, other, names in (("age", "age_band", "gender", AGE_BANDS), ("gender", "gender", "age_band", GENDER_NAMES)):
        alone = F.col(other) == ALL
        sums += [total(alone & F.col(column).isin(names)).alias(chart), *[total(alone & (F.col(column) == n)).alias(n) for n in names]]
        charts += [F.struct(F.lit(chart).alias("chart"), F.lit(n).alias("name"), percent(F.col(f"`{n}`"), F.col(chart)).alias("value"), "total") for n in names]
    return everywhere.agg(*sums).select(F.inline(F.array(*charts)))

"""Order and customer cleaning.

Step order matters. Rows are deduplicated first, then returns and invalid rows are dropped. Price
outlier fences are computed from the remaining rows, and replacement prices from the inliers.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywright.functions.labels import first_matching_label, resolve_aliases
from tallywright.functions.numbers import count_where
from tallywright.operators.duplicates import count_copies
from tallywright.operators.imputation import fill_with_median
from tallywright.operators.joins import Lookup
from tallywright.operators.outliers import estimated_upper_fences, upper_fences
from tallywright.operators.profiling import count_metrics, dedup_counts
from tallywright.operators.reshape import aggregate
from tallywright.sources.checkpoints import stage

# Known country name variants, mapped to their canonical names.
COUNTRY_ALIASES = {
    "UK": "United Kingdom",
    "united kingdom": "United Kingdom",
    "USA": "United States",
}

# A price more than this many IQRs above its category's Q3 is treated as a data entry error.
PRICE_FENCE_IQR_MULTIPLIER = 3.0

_CATEGORY_KEYS = ["product_category"]


def standardize_country() -> Column:
    """Map known ``country`` aliases to their canonical names."""
    return resolve_aliases("country", COUNTRY_ALIASES)


def clean_customers(customers: DataFrame) -> DataFrame:
    """Standardize countries and fill missing ages with the median age."""
    return fill_with_median(
        customers.withColumn("country", standardize_country()), ["age"]
    )


def audit_customers(customers: DataFrame) -> DataFrame:
    """Count the raw customer rows and the values that cleaning changes."""
    return count_metrics(
        customers,
        raw_rows=F.count("*"),
        countries_renamed=F.count_if(F.col("country").isin(*COUNTRY_ALIASES)),
        age_missing=F.count_if(F.isnull("age")),
        clean_rows=F.count("*"),
    )


def is_sale() -> Column:
    """Return a predicate for order rows that count towards revenue, including zero quantities."""
    return F.expr("quantity >= 0 AND product_category IS NOT NULL")


def is_return() -> Column:
    """Return a predicate for product returns (order rows with a negative quantity)."""
    return F.col("quantity") < 0


def deduplicate_sales(orders: DataFrame) -> DataFrame:
    """Filter orders to sales, drop exact duplicates and stage the result for reuse."""
    return stage(orders.where(is_sale()).distinct())


def fit_price_rules(sales: DataFrame) -> DataFrame:
    """Compute the ``PriceRules`` lookup table from deduplicated sales."""
    fences = upper_fences(
        sales, "unit_price", _CATEGORY_KEYS, PRICE_FENCE_IQR_MULTIPLIER
    )
    return fences.withColumnRenamed("inlier_median", "replacement_price")


class PriceRules:
    """Per-category outlier fences and replacement prices, from a table matching ``SCHEMA``."""

    SCHEMA = "product_category string, upper_fence double, replacement_price double"

    def __init__(self, rules: DataFrame):
        self._rules = Lookup(rules, _CATEGORY_KEYS)

    def beside(self, orders: DataFrame) -> DataFrame:
        """Join ``upper_fence`` and ``replacement_price`` to orders and add ``is_outlier``."""
        joined = self._rules.attach_to(orders)
        return joined.selectExpr("*", "unit_price > upper_fence AS is_outlier")

    def repair(self, sales: DataFrame) -> DataFrame:
        """Impute missing and outlier prices with the category's replacement price."""
        price = F.expr("coalesce(IF(is_outlier, NULL, unit_price), replacement_price)")
        return self.beside(sales).withColumn("unit_price", price).select(sales.columns)


def with_revenue(sales: DataFrame) -> DataFrame:
    """Fill missing discounts with 0 and add ``revenue``, which is null if the price is null."""
    return sales.fillna(0, "discount_pct").selectExpr(
        "*", "unit_price * quantity * (1 - discount_pct) AS revenue"
    )


def clean_orders(orders: DataFrame) -> DataFrame:
    """Deduplicate sales, impute missing and outlier prices, and add ``revenue``."""
    sales = deduplicate_sales(orders)
    return with_revenue(PriceRules(fit_price_rules(sales)).repair(sales))


class AuditedOrders:
    """The same cleaning as ``clean_orders``, with an audit trail for every dropped row."""

    def __init__(self, orders: DataFrame):
        self._distinct = stage(count_copies(orders))

    def sales(self) -> DataFrame:
        """Return the deduplicated rows that count towards revenue, before imputation."""
        return self._distinct.where(is_sale()).drop("copies")

    def quarantine(self) -> DataFrame:
        """Return the deduplicated rejected rows with their ``reason`` and ``copies`` count."""
        reasons = {
            "return": is_return(),
            "no_quantity": F.isnull("quantity"),
            "sale": is_sale(),
        }
        return (
            self._distinct.withColumn(
                "reason", first_matching_label(reasons, default="no_category")
            )
            .where("reason <> 'sale'")
            .select(*self.sales().columns, "reason", "copies")
        )

    def clean(self) -> DataFrame:
        """Return the sales with missing and outlier prices imputed and ``revenue`` added."""
        return with_revenue(self._price_rules.repair(self.sales()))

    def log(self) -> DataFrame:
        """Count the dropped rows, outliers and missing values across the cleaning steps."""
        sale_count = F.count_if(is_sale())
        return_count = F.count_if(is_return())
        return count_metrics(
            self._price_rules.beside(self._distinct),
            **dedup_counts(),
            returns_removed=return_count,
            unusable_removed=F.count("*") - return_count - sale_count,
            price_outliers=F.count_if(is_sale() & F.col("is_outlier")),
            discount_missing=F.count_if(is_sale() & F.isnull("discount_pct")),
            price_missing=F.count_if(is_sale() & F.isnull("unit_price")),
            clean_rows=sale_count,
        )

    @cached_property
    def _price_rules(self) -> PriceRules:
        return PriceRules(fit_price_rules(self.sales()))


def price_outliers(orders: DataFrame) -> DataFrame:
    """Return deduplicated sales with outlier prices, plus the upper fence and replacement price."""
    sales = deduplicate_sales(orders)
    outliers = PriceRules(fit_price_rules(sales)).beside(sales).where("is_outlier")
    return outliers.select(
        "order_id",
        "order_date",
        *_CATEGORY_KEYS,
        "unit_price",
        "upper_fence",
        "replacement_price",
    )


def estimate_price_fences(orders: DataFrame) -> DataFrame:
    """Approximate each category's price quartiles and upper fence, and count prices above it."""
    prices = stage(
        orders.where(is_sale()).distinct().select(*_CATEGORY_KEYS, "unit_price")
    )
    fences = estimated_upper_fences(
        prices, "unit_price", _CATEGORY_KEYS, PRICE_FENCE_IQR_MULTIPLIER
    )
    return fences.withColumnRenamed("value_count", "price_count")


def return_rates(orders: DataFrame) -> DataFrame:
    """Compute units sold, units returned and return rate per category from deduplicated orders."""
    units = aggregate(
        orders.where(
            "product_category IS NOT NULL AND quantity IS NOT NULL"
        ).distinct(),
        _CATEGORY_KEYS,
        units_sold=count_where(is_sale(), "quantity"),
        units_returned=-count_where(is_return(), "quantity"),
    )
    return units.withColumn("return_rate", F.try_divide("units_returned", "units_sold"))

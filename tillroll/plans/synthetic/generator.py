"""Generate the five tables of a synthetic shop dataset.

Every value is derived from the seed and a row number. Child rows recompute parent attributes from the
parent's row number, which keeps the tables consistent without any joins or shuffles.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    ceil,
    col,
    concat,
    concat_ws,
    create_map,
    date_sub,
    floor,
    format_string,
    least,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    transform,
    when,
)

from tillroll.functions.draws import RowRandom
from tillroll.functions.money import CENT
from tillroll.model import (
    DEFAULT_AS_OF,
    MAX_LINES_PER_ORDER,
    MAX_QUANTITY,
    PRICE,
    TIMESTAMP,
)
from tillroll.plans.synthetic import vocabulary
from tillroll.sources.shop import Shop

PREMIUM_SHARE = 0.25
PRICE_CENTS = (999, 99_999)
COST_PERCENTS = (30, 70)
REVIEW_LENGTH = (5, 20)

# Fractions of customers eligible to write reviews and of products eligible to receive them.
REVIEWING_CUSTOMERS = Fraction(4, 5)
REVIEWED_PRODUCTS = Fraction(3, 4)

# Maximum age of each record type, in days.
MAX_AGE_DAYS = {"signup": 1095, "product": 730, "order": 730, "review": 600}


@dataclass(frozen=True)
class ShopSize:
    customers: int
    products: int
    orders: int
    reviews: int

    @classmethod
    def for_customers(cls, num_customers: int) -> ShopSize:
        """Derive row counts from the default ratios: 0.4 products, 3 orders and 1.6 reviews per customer."""
        num_products, num_reviews = (
            math.ceil(num_customers * Fraction(ratio)) for ratio in ("0.4", "1.6")
        )
        return cls(num_customers, num_products, 3 * num_customers, num_reviews)


@dataclass(frozen=True)
class ShopGenerator:
    """Generates the tables as lazy DataFrames. Output is deterministic for a given size, seed and as-of date."""

    spark: SparkSession
    size: ShopSize
    seed: int = 42
    as_of: date = DEFAULT_AS_OF

    def shop(self) -> Shop:
        return Shop.of(
            customers=self.customers(),
            products=self.products(),
            orders=self.orders(),
            order_items=self.order_items(),
            reviews=self.reviews(),
        )

    def customers(self) -> DataFrame:
        customer_number = col("number")
        rng = self._draws(customer_number)
        name_choices = {
            "first_name": vocabulary.FIRST_NAMES,
            "last_name": vocabulary.LAST_NAMES,
        }
        name_parts = (rng.one_of(part, words) for part, words in name_choices.items())
        username_parts = (
            rng.one_of(part, [word.lower() for word in words])
            for part, words in name_choices.items()
        )
        domain = rng.one_of("domain", vocabulary.EMAIL_DOMAINS)
        return self._numbered(self.size.customers, "number").select(
            self._customer_id(customer_number),
            concat_ws(" ", *name_parts).alias("name"),
            concat_ws("@", concat_ws(".", *username_parts), domain).alias("email"),
            self._past_day(rng, "signup").alias("signup_date"),
            self._country(customer_number).alias("country"),
            rng.chance("premium", PREMIUM_SHARE).alias("is_premium"),
        )

    def products(self) -> DataFrame:
        product_id = col("product_id")
        rng = self._draws(product_id)
        prefixes = vocabulary.NAME_PREFIXES_BY_CATEGORY
        prefix_map = create_map(
            *(
                lit(part)
                for name, words in prefixes.items()
                for part in (name, list(words))
            )
        )
        category = col("category")
        price_cents = col("price_cents")
        category_title = rng.one_of("category", [name.title() for name in prefixes])
        name_parts = [
            rng.one_of("name", prefix_map[category]),
            category_title,
            rng.between("model", 1, 1000),
        ]
        sku_parts = [
            rng.between("sku", 10_000, 99_999),
            rng.one_of("sku_letter", "ABC"),
            product_id,
        ]
        min_cost, max_cost = (price_cents * percent / 100 for percent in COST_PERCENTS)
        return (
            self._numbered(self.size.products, "product_id")
            .withColumn("category", rng.one_of("category", list(prefixes)))
            .withColumn("price_cents", self._price_cents(product_id))
            .select(
                product_id,
                format_string("SKU-%05d-%s-%04d", *sku_parts).alias("sku"),
                format_string("%s %s Item %d", *name_parts).alias("name"),
                category,
                _cents_to_price(price_cents).alias("price"),
                _cents_to_price(
                    rng.between("cost", ceil(min_cost), floor(max_cost))
                ).alias("cost"),
                self._past_day(rng, "product").alias("created_at"),
            )
        )

    def orders(self) -> DataFrame:
        rng = self._draws(col("order_id"))
        customer_number = rng.between("buyer", 1, self.size.customers)

        def add_line_total(total_cents: Column, product_id: Column) -> Column:
            return total_cents + self._quantity(product_id) * self._price_cents(
                product_id
            )

        return self._baskets().select(
            "order_id",
            self._customer_id(customer_number),
            self._past_day(rng, "order").alias("order_date"),
            rng.weighted("status", vocabulary.STATUS_WEIGHTS).alias("status"),
            _cents_to_price(
                aggregate("basket", lit(0).cast("bigint"), add_line_total)
            ).alias("total_amount"),
            self._country(customer_number).alias("shipping_country"),
        )

    def order_items(self) -> DataFrame:
        """Generate order lines. IDs increase with the order ID but have gaps, as consecutive IDs need a global sort."""
        product_id = col("product_id")
        # Baskets are never empty, but a non-outer explode would evaluate each one twice more to check that.
        lines = self._baskets().select(
            "order_id", posexplode_outer("basket").alias("place", "product_id")
        )
        return lines.select(
            ((col("order_id") - 1) * MAX_LINES_PER_ORDER + col("place") + 1).alias(
                "order_item_id"
            ),
            "order_id",
            product_id,
            self._quantity(product_id).cast("int").alias("quantity"),
            _cents_to_price(self._price_cents(product_id)).alias("unit_price"),
        )

    def reviews(self) -> DataFrame:
        rng = self._draws(col("review_id"))
        first_word = rng.within(lit(1)).one_of(
            "word", [word.capitalize() for word in vocabulary.REVIEW_WORDS]
        )
        remaining_words = transform(
            sequence(lit(2), rng.between("length", *REVIEW_LENGTH)),
            lambda position: rng.within(position).one_of(
                "word", vocabulary.REVIEW_WORDS
            ),
        )
        return self._numbered(self.size.reviews, "review_id").select(
            "review_id",
            self._from_pool(
                rng, "subject", self.size.products, REVIEWED_PRODUCTS
            ).alias("product_id"),
            self._customer_id(
                self._from_pool(rng, "author", self.size.customers, REVIEWING_CUSTOMERS)
            ),
            rng.weighted("rating", vocabulary.RATING_WEIGHTS).alias("rating"),
            concat(concat_ws(" ", first_word, remaining_words), lit(".")).alias(
                "review_text"
            ),
            self._past_day(rng, "review").alias("created_at"),
        )

    def _baskets(self) -> DataFrame:
        """Sample each order's products uniformly without replacement, using Floyd's algorithm."""
        rng = self._draws(col("order_id"))
        max_id = lit(self.size.products).cast("bigint")
        num_lines = least(rng.between("lines", 1, MAX_LINES_PER_ORDER), max_id)

        def add_product(basket: Column, upper_bound: Column) -> Column:
            candidate = rng.within(upper_bound).between("product", 1, upper_bound)
            return array_append(
                basket,
                when(array_contains(basket, candidate), upper_bound).otherwise(
                    candidate
                ),
            )

        basket = aggregate(
            sequence(max_id - num_lines + 1, max_id),
            array().cast("array<bigint>"),
            add_product,
        )
        return self._numbered(self.size.orders, "order_id").withColumn("basket", basket)

    def _from_pool(
        self, rng: RowRandom, name: str, population: int, fraction: Fraction
    ) -> Column:
        """Sample a row number from a wrap-around range covering ``fraction`` of the population at a random offset."""
        offset = self._draws(lit(0)).between(f"{name}_pool", 0, population)
        return (
            pmod(
                offset + rng.between(name, 1, math.ceil(population * fraction)),
                lit(population),
            )
            + 1
        )

    def _customer_id(self, customer_number: Column) -> Column:
        return self._draws(customer_number).uuid("customer").alias("customer_id")

    def _country(self, customer_number: Column) -> Column:
        return self._draws(customer_number).one_of("country", vocabulary.COUNTRIES)

    def _price_cents(self, product_id: Column) -> Column:
        return self._draws(product_id).between("price", *PRICE_CENTS)

    def _quantity(self, product_id: Column) -> Column:
        return (
            self._draws(col("order_id"))
            .within(product_id)
            .between("quantity", 1, MAX_QUANTITY)
        )

    def _past_day(self, rng: RowRandom, record_type: str) -> Column:
        age_days = rng.between(f"{record_type}_age", 0, MAX_AGE_DAYS[record_type]).cast(
            "int"
        )
        return date_sub(lit(self.as_of), age_days).cast(TIMESTAMP)

    def _draws(self, row_number: Column) -> RowRandom:
        return RowRandom(self.seed, (row_number.cast("bigint"),))

    def _numbered(self, num_rows: int, column_name: str) -> DataFrame:
        return self.spark.range(1, num_rows + 1).toDF(column_name)


def _cents_to_price(cents: Column) -> Column:
    return (cents * CENT).cast(PRICE)

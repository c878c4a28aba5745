"""Price model feature engineering: room imputation, compound categories and offer deduplication."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    struct,
    when,
)

from flatlake.functions import numbers, splits
from flatlake.functions.measures import size_bin
from flatlake.operators.dedup import keep_first_per_key, deduplicate_whole_rows
from flatlake.operators.lookup import Lookup, join_lookup
from flatlake.operators.ranking import with_row_number
from flatlake.plans.market import fill_unknown_area
from flatlake.plans.silver import filter_by_listing_type, with_compound
from flatlake.schemas import SALE
from flatlake.sources.scratch import materialize

# Asking prices at or below this are deposits or instalments rather than full property prices.
PRICE_FLOOR = 200_000
# Minimum number of priced rows for a compound to get its own category.
MIN_COMPOUND_ROWS = 10
NO_COMPOUND = "no_compound"
OTHER_COMPOUND = "other_compound"

ROOM_COLUMNS = ("bedrooms", "bathrooms")
CATEGORICAL_COLUMNS = ("area", "compound_final")
# Features in vector order. Categorical features are one-hot encoded; the rest take one slot each.
FEATURE_COLUMNS = (
    "size_numeric",
    "bedrooms_numeric",
    "bathrooms_numeric",
    "area",
    "is_compound",
    "compound_final",
)
MODEL_ROW_COLUMNS = (
    "row_id",
    "listing_id",
    "url",
    "scrape_date",
    "area",
    "price",
    "size_numeric",
    "size_bin",
    "bedrooms_numeric",
    "bathrooms_numeric",
    "is_compound",
    "compound_final",
)


def with_size_bin(rows: DataFrame) -> DataFrame:
    return rows.withColumn("size_bin", size_bin(col("size_numeric")))


def bin_means(rows: DataFrame, weight: str | None = None) -> DataFrame:
    """Return the row count and mean bedroom and bathroom counts per size bin.

    ``weight`` optionally names a column of frequency weights.
    """
    row_weight = col(weight) if weight else lit(1)

    def weighted_mean(value: Column) -> Column:
        return F.sum(value.cast("double") * row_weight) / F.sum(
            when(value.isNotNull(), row_weight)
        )

    means = (
        weighted_mean(col(f"{room}_numeric")).alias(f"avg_{room}_for_bin")
        for room in ROOM_COLUMNS
    )
    return rows.groupBy("size_bin").agg(F.sum(row_weight).alias("row_count"), *means)


def impute_room_counts(rows: DataFrame, means: DataFrame) -> DataFrame:
    """Impute null room counts with the size bin's rounded mean and flag them as predicted."""
    imputed_cols = {}
    for room in ROOM_COLUMNS:
        room_count = col(f"{room}_numeric")
        imputed_cols[f"{room}_numeric"] = coalesce(
            room_count, F.round(f"avg_{room}_for_bin")
        )
        imputed_cols[f"{room}_is_predicted"] = room_count.isNull()
    # There are only five size bins, so broadcast the lookup to avoid a shuffle.
    lookup = broadcast(means.drop("row_count"))
    joined = rows.join(lookup, "size_bin", "left").withColumns(imputed_cols)
    return joined.drop(*(f"avg_{room}_for_bin" for room in ROOM_COLUMNS))


def _filter_sales_above_floor(listings: DataFrame, price_floor: float) -> DataFrame:
    sales = filter_by_listing_type(listings, SALE).withColumn(
        "price", numbers.stripped_number(col("price"))
    )
    return sales.filter(col("price") > price_floor)


def _derive_sale_features(sales: DataFrame) -> DataFrame:
    features = with_compound(with_size_bin(fill_unknown_area(sales)))
    return features.select(*MODEL_ROW_COLUMNS[:-1], "compound_raw")


def get_priced_sales(
    listings: DataFrame, price_floor: float = PRICE_FLOOR
) -> DataFrame:
    """Return sale rows above the price floor, with a numeric price, size bin and compound."""
    return _derive_sale_features(_filter_sales_above_floor(listings, price_floor))


def compound_class(is_frequent: Column) -> Column:
    name = col("compound_raw")
    return (
        when(name.isNull(), NO_COMPOUND)
        .when(is_frequent, name)
        .otherwise(OTHER_COMPOUND)
    )


def count_by_compound(
    priced_sales: DataFrame, min_rows: int = MIN_COMPOUND_ROWS
) -> DataFrame:
    """Return the row count, distinct listing count and model category for each compound."""
    counts = priced_sales.groupBy("compound_raw").agg(
        count("*").alias("row_count"),
        count_distinct(numbers.empty_as_null(col("listing_id"))).alias("listing_count"),
    )
    return counts.withColumn(
        "compound_final", compound_class(col("row_count") >= min_rows)
    )


def has_required_features() -> Column:
    return col("size_numeric").isNotNull() & reduce(
        Column.__and__, (col(f"{room}_numeric").isNotNull() for room in ROOM_COLUMNS)
    )


@dataclass(frozen=True)
class Preparation:
    """Preprocessing state fitted on priced sales. It is saved with the model and never refitted."""

    price_floor: float
    bin_means: DataFrame
    frequent_compounds: Lookup

    @classmethod
    def learn(
        cls, priced_sales: DataFrame, price_floor: float, min_compound_rows: int
    ) -> "Preparation":
        """Fit in a single scan by pre-aggregating on size bin, compound and room counts."""
        grouped = priced_sales.groupBy(
            "size_bin", "compound_raw", *(f"{room}_numeric" for room in ROOM_COLUMNS)
        )
        group_counts = materialize(grouped.count(), "kinds")
        compound_counts = group_counts.groupBy("compound_raw").agg(
            F.sum("count").alias("row_count")
        )
        frequent_compounds = compound_counts.filter(
            col("row_count") >= min_compound_rows
        ).dropna()
        return cls.from_tables(
            price_floor, bin_means(group_counts, "count"), frequent_compounds
        )

    @classmethod
    def from_tables(
        cls, price_floor: float, means: DataFrame, frequent_compounds: DataFrame
    ) -> "Preparation":
        return cls(
            price_floor,
            means,
            Lookup(frequent_compounds, ["compound_raw"], rows_per_key="row_count"),
        )

    def apply(self, priced_sales: DataFrame) -> DataFrame:
        """Impute room counts and add compound_final."""
        joined = self.frequent_compounds.join(
            impute_room_counts(priced_sales, self.bin_means), "left"
        )
        compound_final = compound_class(col("row_count").isNotNull())
        return joined.withColumn("compound_final", compound_final).select(
            *MODEL_ROW_COLUMNS
        )


def _deduplicate_offers(sales: DataFrame) -> DataFrame:
    return deduplicate_whole_rows(sales, ["listing_id", "price"], "row_id")


@dataclass(frozen=True)
class ModelInput:
    """Fitted preprocessing state and price model input rows, derived from Silver.

    ``offers`` holds the first row per listing and price, including rows with missing features.
    """

    preparation: Preparation
    offers: DataFrame

    @classmethod
    def from_silver(
        cls,
        silver: DataFrame,
        price_floor: float = PRICE_FLOOR,
        min_compound_rows: int = MIN_COMPOUND_ROWS,
    ) -> "ModelInput":
        priced_sales = materialize(get_priced_sales(silver, price_floor), "priced")
        preparation = Preparation.learn(priced_sales, price_floor, min_compound_rows)
        return cls(
            preparation,
            materialize(preparation.apply(_deduplicate_offers(priced_sales)), "offers"),
        )

    @classmethod
    def from_stored_silver(
        cls,
        silver: DataFrame,
        price_floor: float = PRICE_FLOOR,
        min_compound_rows: int = MIN_COMPOUND_ROWS,
    ) -> "ModelInput":
        """Like ``from_silver``, for file-backed Silver, which is cheaper to rescan than to copy.

        Offers are materialized with is_train so that training passes do not rehash their keys.
        """
        sales = _filter_sales_above_floor(silver, price_floor)
        preparation = Preparation.learn(
            _derive_sale_features(sales), price_floor, min_compound_rows
        )
        offers = preparation.apply(_derive_sale_features(_deduplicate_offers(sales)))
        return cls(
            preparation,
            materialize(with_train_test_split(offers).drop("fold"), "offers"),
        )

    @property
    def rows(self) -> DataFrame:
        """The offers that have all required features."""
        return self.offers.filter(has_required_features())

    def skipped_rows(self) -> int:
        return self.offers.filter(~has_required_features()).count()


def with_train_test_split(model_rows: DataFrame) -> DataFrame:
    """Add is_train and fold. All rows of a listing share the same split and fold."""
    key = col("listing_id")
    return model_rows.withColumns(
        {"is_train": splits.is_train(key), "fold": splits.assign_fold(key)}
    )


def index_category_labels(model_rows: DataFrame) -> DataFrame:
    """Index each categorical feature's labels from 0 by descending frequency, then by name."""

    def index_labels(feature: str) -> DataFrame:
        counts = model_rows.groupBy(
            lit(feature).alias("feature"), col(feature).alias("label")
        )
        counts = counts.agg(count("*").alias("row_count"))
        return with_row_number(
            counts, [desc("row_count"), asc("label")], "label_index", first=0
        )

    return reduce(DataFrame.unionByName, map(index_labels, CATEGORICAL_COLUMNS))


def with_sparse_features(model_rows: DataFrame) -> DataFrame:
    """Add the sparse feature vector as vector_size, slots (non-zero indices) and slot_values.

    Label indices are looked up with a join, so category cardinality is not limited.
    """
    labels = index_category_labels(model_rows)
    rows = model_rows
    label_counts = dict(labels.groupBy("feature").count().collect())
    entries, vector_size = [], 0
    for name in FEATURE_COLUMNS:
        slot = lit(vector_size)
        value = col(name)
        width = 1
        if name in CATEGORICAL_COLUMNS:
            slot_lookup = labels.filter(col("feature") == name).select(
                col("label").alias(name),
                (col("label_index") + vector_size).alias(f"{name}_slot"),
            )
            rows = join_lookup(rows, slot_lookup, [name])
            slot = col(f"{name}_slot")
            value = lit(1)
            width = label_counts.get(name, 0)
        entries.append(struct(slot.alias("slot"), value.cast("double").alias("value")))
        vector_size += width
    nonzero_entries = F.filter(array(*entries), lambda entry: entry["value"] != 0)
    return rows.select(
        *model_rows.columns,
        lit(vector_size).alias("vector_size"),
        nonzero_entries["slot"].alias("slots"),
        nonzero_entries["value"].alias("slot_values"),
    )


def compute_sale_funnel(silver: DataFrame) -> DataFrame:
    """Count scraped sale rows per day by their outcome in price model preprocessing."""
    base_cols = [
        "row_id",
        "listing_type",
        "scrape_date",
        "price",
        "listing_id",
        "copies",
    ]
    numeric_cols = ["size_numeric", *(f"{room}_numeric" for room in ROOM_COLUMNS)]
    sales = filter_by_listing_type(silver, SALE).select(*base_cols, *numeric_cols)
    sales = materialize(
        with_size_bin(sales.withColumn("price", numbers.stripped_number(col("price")))),
        "sales",
    )
    price = col("price")
    priced_sales = sales.filter(price > PRICE_FLOOR)
    offers = impute_room_counts(
        keep_first_per_key(priced_sales, ["listing_id", "price"], ["row_id"]),
        bin_means(priced_sales),
    )

    def count_outcomes(rows: DataFrame, **counts: Column) -> DataFrame:
        daily_counts = rows.groupBy("scrape_date").agg(
            *(expr.alias(name) for name, expr in counts.items())
        )
        return daily_counts.unpivot("scrape_date", list(counts), "outcome", "row_count")

    # Count every priced row as repeated_listing, then subtract the rows left after deduplication.
    input_counts = count_outcomes(
        sales,
        same_day_duplicate=F.sum("copies") - count("*"),
        no_price=count_if(price.isNull()),
        below_floor=count_if(price <= PRICE_FLOOR),
        repeated_listing=count_if(price > PRICE_FLOOR),
    )
    offer_counts = count_outcomes(
        offers,
        repeated_listing=-count("*"),
        missing_input=count_if(~has_required_features()),
        model_row=count_if(has_required_features()),
    )
    outcomes = input_counts.unionByName(offer_counts).groupBy("scrape_date", "outcome")
    return outcomes.agg(F.sum("row_count").alias("row_count")).filter(
        col("row_count") > 0
    )

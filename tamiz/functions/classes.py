"""Column expressions for sentiment class ids, class names and class probabilities."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tamiz.settings import (
    CLASS_IDS,
    CLASS_NAMES,
    CONFIDENCE_THRESHOLD,
    PUBLISHED_DECIMALS,
)


def rating_to_class_id(rating: str, min_rating: int) -> Column:
    """Map a five-point rating starting at `min_rating` to a class id, or null if it is out of range."""
    return F.expr(
        f"CASE WHEN {rating} IN ({min_rating}, {min_rating + 1}) THEN 0 WHEN {rating} = {min_rating + 2} THEN 1"
        f" WHEN {rating} IN ({min_rating + 3}, {min_rating + 4}) THEN 2 END"
    )


def class_name(class_id: Column | str) -> Column:
    """Map a class id to its name. Null input returns null."""
    return F.get(F.lit(list(CLASS_NAMES)), class_id)


def class_name_to_id(name: Column | str) -> Column:
    """Map a class name to its id, or null if the name is unknown."""
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(CLASS_NAMES)), F.lit(list(CLASS_IDS))), name
    )


def class_column_names(prefix: str) -> list[str]:
    """Return one column name per class, such as `p_negativo`, `p_neutro` and `p_positivo`."""
    return [f"{prefix}_{name.lower()}" for name in CLASS_NAMES]


def count_by_class(class_column: str) -> list[Column]:
    """Return aggregate expressions that count rows per class, aliased `n_negativo` and so on."""
    return [
        F.expr(f"count_if({class_column} = {c}) AS {name}")
        for c, name in enumerate(class_column_names("n"))
    ]


def build_class_array(element_sql: Callable[[int], str]) -> Column:
    """Build an array in class order, where `element_sql` maps each class id to a SQL expression."""
    return F.expr(f"array({', '.join(map(element_sql, CLASS_IDS))})")


def odds(log_scores: str) -> Column:
    """Exponentiate an array of log scores, subtracting the maximum first to avoid underflow on long texts."""
    return build_class_array(
        lambda c: f"exp({log_scores}[{c}] - array_max({log_scores}))"
    )


def normalise_weights(weights: str) -> Column:
    """Scale an array column so that it sums to 1."""
    total = " + ".join(f"{weights}[{c}]" for c in CLASS_IDS)
    return build_class_array(lambda c: f"{weights}[{c}] / ({total})")


def argmax(probabilities: Column | str) -> Column:
    """Return the zero-based index of the highest probability. Ties resolve to the first index."""
    return (F.array_position(probabilities, F.array_max(probabilities)) - 1).cast("int")


def is_low_confidence(
    probabilities: Column | str, threshold: float = CONFIDENCE_THRESHOLD
) -> Column:
    """Return whether the highest unrounded probability is below the threshold."""
    return F.array_max(probabilities) < threshold


def to_probability_map(probabilities: str) -> Column:
    """Convert a probability array to a map keyed by class name, rounded to `PUBLISHED_DECIMALS`."""
    entries = (
        f"'{name}', round({probabilities}[{c}], {PUBLISHED_DECIMALS})"
        for c, name in enumerate(CLASS_NAMES)
    )
    return F.expr(f"map({', '.join(entries)})")

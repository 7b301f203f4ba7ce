"""Classification metrics, all derived from a confusion matrix built in a single aggregation.

The functions take column names and return SQL expressions that can be nested in `selectExpr` and
`expr`. Division by zero yields 0.
"""

from collections.abc import Callable

from tamiz.settings import CLASS_IDS


def _sum_over_classes(term_sql: Callable[[int], str]) -> str:
    return "(" + " + ".join(term_sql(c) for c in CLASS_IDS) + ")"


def safe_divide(dividend: str, divisor: str) -> str:
    """Return SQL for `dividend / divisor`, or 0 where the result is undefined."""
    return f"coalesce(try_divide({dividend}, {divisor}), 0D)"


def confusion_matrix(label: str, prediction: str, count: str = "1") -> str:
    """Return aggregate SQL for a confusion matrix with true classes as rows and predicted classes as columns.

    Each input row is weighted by `count`.
    """

    def cell_sql(true_id: int, predicted_id: int) -> str:
        return f"coalesce(sum(if({label} = {true_id} AND {prediction} = {predicted_id}, {count}, 0)), 0)"

    rows = (
        ", ".join(cell_sql(true_id, predicted_id) for predicted_id in CLASS_IDS)
        for true_id in CLASS_IDS
    )
    return "array(" + ", ".join(f"array({row})" for row in rows) + ")"


def support(matrix: str, c: int) -> str:
    """Return SQL for the number of reviews whose true class is `c`."""
    return _sum_over_classes(lambda column: f"{matrix}[{c}][{column}]")


def predicted(matrix: str, c: int) -> str:
    """Return SQL for the number of reviews predicted as class `c`."""
    return _sum_over_classes(lambda row: f"{matrix}[{row}][{c}]")


def true_positives(matrix: str, c: int) -> str:
    """Return SQL for the number of reviews correctly predicted as class `c`."""
    return f"{matrix}[{c}][{c}]"


def total(matrix: str) -> str:
    """Return SQL for the total number of reviews in the matrix."""
    return _sum_over_classes(lambda c: support(matrix, c))


def total_correct(matrix: str) -> str:
    """Return SQL for the number of correct predictions (the sum of the diagonal)."""
    return _sum_over_classes(lambda c: true_positives(matrix, c))


def accuracy(matrix: str) -> str:
    """Return SQL for the fraction of reviews classified correctly."""
    return safe_divide(total_correct(matrix), total(matrix))


def precision(matrix: str, c: int) -> str:
    """Return SQL for the precision of class `c`: true positives over predicted positives."""
    return safe_divide(true_positives(matrix, c), predicted(matrix, c))


def recall(matrix: str, c: int) -> str:
    """Return SQL for the recall of class `c`: true positives over support."""
    return safe_divide(true_positives(matrix, c), support(matrix, c))


def f1(matrix: str, c: int) -> str:
    """Return SQL for the F1 score of class `c`: the harmonic mean of precision and recall."""
    return safe_divide(
        f"2 * {true_positives(matrix, c)}",
        f"{support(matrix, c)} + {predicted(matrix, c)}",
    )


def macro_average(metric: Callable[[str, int], str], matrix: str) -> str:
    """Return SQL for the unweighted mean of a per-class metric, including classes absent from the data."""
    return f"({_sum_over_classes(lambda c: metric(matrix, c))} / {len(CLASS_IDS)})"


def f1_macro(matrix: str) -> str:
    """Return SQL for macro-averaged F1, the metric used to select the champion model."""
    return macro_average(f1, matrix)


def f1_weighted(matrix: str) -> str:
    """Return SQL for the mean F1 weighted by class support."""
    return safe_divide(
        _sum_over_classes(lambda c: f"{f1(matrix, c)} * {support(matrix, c)}"),
        total(matrix),
    )

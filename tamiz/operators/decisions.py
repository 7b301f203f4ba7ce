"""Build decision records for customer-service agents from two models' class probabilities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.cluster import materialize
from tamiz.functions.classes import class_name, is_low_confidence, to_probability_map
from tamiz.functions.utc import to_utc_date
from tamiz.operators.ranking import number_within
from tamiz.settings import (
    CLASS_NAMES,
    CONFIDENCE_THRESHOLD,
    GRU,
    NAIVE_BAYES,
    PUBLISHED_DECIMALS,
)

# Messages displayed to agents.
EMPTY_TEXT_MESSAGE = "Texto vacío — ingrese una reseña para analizar"
MODELS_DISAGREE_MESSAGE = (
    "⚠️ SEÑAL DE DUDA: los modelos discrepan — revisión humana recomendada"
)
MODELS_AGREE_MESSAGE = "✅ Modelos coinciden"
LOW_CONFIDENCE_MESSAGE = (
    f"⚠️ Confianza baja (< {CONFIDENCE_THRESHOLD:.0%}) — resultado poco confiable"
)
ACCEPTABLE_CONFIDENCE_MESSAGE = "✅ Confianza aceptable"

# The schema is the same whichever model is compared with Naive Bayes; the `*_gru` columns hold that model's output.
RECORD_SCHEMA = """error STRING, sentimiento STRING, confianza DOUBLE, probabilidades MAP<STRING, DOUBLE>,
    prediccion_nb STRING, prediccion_gru STRING, probs_nb MAP<STRING, DOUBLE>, probs_gru MAP<STRING, DOUBLE>,
    champion STRING, tema_id INT, tema_nombre STRING, flag_duda BOOLEAN, flag_baja_confianza BOOLEAN"""


def short_name(model: str) -> str:
    """Return a model's name as it appears in column names."""
    return "nb" if model == NAIVE_BAYES else model.lower()


def build_decision_columns(champion: str, comparison_model: str) -> dict[str, Column]:
    """Build the champion's prediction columns and both models' outputs from `p_<model>` and `<model>_id`."""
    best_model = short_name(champion)
    models = {"nb": "nb", "gru": short_name(comparison_model)}
    return {
        "sentimiento": class_name(f"{best_model}_id"),
        "confianza": F.round(F.array_max(f"p_{best_model}"), PUBLISHED_DECIMALS),
        "probabilidades": to_probability_map(f"p_{best_model}"),
        **{
            f"prediccion_{suffix}": class_name(f"{model}_id")
            for suffix, model in models.items()
        },
        **{
            f"probs_{suffix}": to_probability_map(f"p_{model}")
            for suffix, model in models.items()
        },
        "champion": F.lit(champion),
    }


def flags(champion: str, comparison_model: str) -> dict[str, Column]:
    """Build the warning flags for model disagreement and low champion confidence."""
    return {
        "flag_duda": F.expr(f"nb_id != {short_name(comparison_model)}_id"),
        "flag_baja_confianza": is_low_confidence(f"p_{short_name(champion)}"),
    }


def _format_percent(probability: str) -> Column:
    """Format a probability as a percentage. Uses decimals so that float error cannot show 0.8705 as 87.0% instead of 87.1%."""
    return F.expr(f"concat(round(CAST({probability} AS DECIMAL(5, 4)) * 100, 1), '%')")


def format_for_display(
    records: DataFrame, key: str, comparison_model: str = GRU
) -> DataFrame:
    """Format each decision record as six strings. For error records, the first is the message and the rest are empty."""
    class_lines = (
        F.concat(F.lit(f"  {name}: "), _format_percent(f"probabilidades['{name}']"))
        for name in CLASS_NAMES
    )
    model_cols = {
        NAIVE_BAYES: "prediccion_nb",
        comparison_model: "prediccion_gru",
        "Champion": "champion",
    }
    model_lines = (
        F.concat(F.lit(f"{label}:".ljust(14)), column)
        for label, column in model_cols.items()
    )
    detail_cols = {
        "probs_txt": F.concat_ws("\n", *class_lines),
        "modelos_txt": F.concat_ws("\n", *model_lines),
        "duda_txt": F.when(F.col("flag_duda"), MODELS_DISAGREE_MESSAGE).otherwise(
            MODELS_AGREE_MESSAGE
        ),
        "confianza_txt": F.when(
            F.col("flag_baja_confianza"), LOW_CONFIDENCE_MESSAGE
        ).otherwise(ACCEPTABLE_CONFIDENCE_MESSAGE),
        "tema_txt": F.expr("concat('Tema ', tema_id, ': ', tema_nombre)"),
    }
    summary = F.concat(
        "sentimiento", F.lit(" (confianza: "), _format_percent("confianza"), F.lit(")")
    )
    return records.select(
        key,
        F.coalesce("error", summary).alias("sentimiento_txt"),
        *(
            F.when(F.isnull("error"), column).otherwise("").alias(name)
            for name, column in detail_cols.items()
        ),
    )


def build_review_queue(records: DataFrame) -> DataFrame:
    """Rank flagged submissions within each received date, most uncertain first."""
    reason = "CASE WHEN NOT flag_duda THEN 'low_confidence' WHEN flag_baja_confianza THEN 'both' ELSE 'doubt' END"
    flagged = records.filter("flag_duda OR flag_baja_confianza").select(
        "submission_id",
        to_utc_date("received_at").alias("received_day"),
        F.expr(reason).alias("reason"),
        "sentimiento",
        "confianza",
        "prediccion_nb",
        "prediccion_gru",
    )
    priority = F.expr(
        "array_position(array('both', 'doubt', 'low_confidence'), reason)"
    )
    order_by = [priority, "confianza", "submission_id"]
    # Sorting reads its input twice, so materialize the scores first.
    queue = number_within(
        materialize(flagged), "received_day", order_by, "queue_position"
    )
    return queue.select(
        "submission_id", "received_day", "queue_position", *flagged.columns[2:]
    )

"""Row-by-row Python reference implementations for results that cannot be expressed in SQL."""

import re
import string
from collections import Counter
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq

CLASSES = ("NEGATIVO", "NEUTRO", "POSITIVO")
NEGATIONS = ("no", "nunca", "ni", "sin", "tampoco", "jamás", "nada", "nadie")
MODELS = {"Naive Bayes": "nb", "GRU": "gru"}


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def clean(text: str) -> str:
    return " ".join(re.sub("<[^>]+>", " ", text).split())


def classic(text: str) -> str:
    negation_marked = re.sub(
        r"\w+", lambda match: "_" * (match[0] in NEGATIONS) + match[0], text.lower()
    )
    return " ".join(re.findall("[a-záéíóúüñ_]+", negation_marked))


def extract_topic_words(text: str | None, stop_words) -> list[str]:
    words = re.findall("[a-záéíóúüñ]+", (text or "").lower())
    return [word for word in words if len(word) > 2 and word not in stop_words]


def count_topic_terms(text: str | None, stop_words) -> Counter:
    words = extract_topic_words(text, stop_words)
    return Counter([*words, *map(" ".join, pairwise(words))])


def tokens(text: str | None) -> list[str]:
    separators = "\t\n" + string.punctuation.replace("'", "")
    normalized = "".join(
        " " if c in separators else c for c in (text or "").lower().strip()
    )
    return [token for token in normalized.split(" ") if token]


def run_gru(tensors: dict[str, np.ndarray], vectors) -> list[float]:
    state = np.zeros(64)
    for vector in vectors:
        input_proj = np.split(
            vector @ tensors["input_kernel"] + tensors["input_bias"][0], 3
        )
        hidden_proj = np.split(
            state @ tensors["recurrent_kernel"] + tensors["recurrent_bias"][0], 3
        )
        update, reset = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
    exp_logits = np.exp(state @ tensors["output_kernel"] + tensors["output_bias"][0])
    return (exp_logits / exp_logits.sum()).tolist()


def share(numerator: float, denominator: float) -> float:
    return numerator / denominator if denominator else 0.0


def compute_class_metrics(rows: list[dict], model: str, class_id: int) -> dict:
    support = sum(row["sentiment_id"] == class_id for row in rows)
    predicted = sum(row[f"{model}_id"] == class_id for row in rows)
    correct = sum(row["sentiment_id"] == row[f"{model}_id"] == class_id for row in rows)
    return {
        "support": support,
        "predicted": predicted,
        "correct": correct,
        "class_precision": share(correct, predicted),
        "class_recall": share(correct, support),
        "f1": share(2 * correct, support + predicted),
    }


def compute_model_metrics(rows: list[dict], model: str) -> dict:
    class_metrics = [
        compute_class_metrics(rows, model, class_id) for class_id in range(3)
    ]
    return {
        "accuracy": share(
            sum(metrics["correct"] for metrics in class_metrics), len(rows)
        ),
        "f1_macro": sum(metrics["f1"] for metrics in class_metrics) / 3,
        "f1_weighted": share(
            sum(metrics["f1"] * metrics["support"] for metrics in class_metrics),
            len(rows),
        ),
    }


def champion(rows: list[dict]) -> str:
    return max(
        MODELS,
        key=lambda name: round(
            compute_model_metrics(rows, MODELS[name])["f1_macro"], 4
        ),
    )


def compute_confusion_cells(rows: list[dict]) -> list[dict]:
    cells = []
    for name, model in MODELS.items():
        for true_id, predicted_id in np.ndindex(3, 3):
            predictions = [
                row[f"{model}_id"] for row in rows if row["sentiment_id"] == true_id
            ]
            n_reviews = predictions.count(predicted_id)
            cell = {"model": name, "true_id": true_id, "predicted_id": predicted_id}
            cells.append(
                cell
                | {
                    "n_reviews": n_reviews,
                    "row_share": share(n_reviews, len(predictions)),
                }
            )
    return cells

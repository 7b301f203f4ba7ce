"""A small test dataset of edge cases. All texts, malformed lines and metrics are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tamiz.kernels.gru import Gru
from tamiz.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "TIMESTAMP_LTZ": pa.timestamp("us", "UTC"),
    "ARRAY<FLOAT>": pa.list_(pa.float32()),
}

SENTIMENT_PHRASES = (
    ["no funciona", "fatal", "nunca más", "roto", "pésimo"],
    ["regular", "ni bien ni mal", "pasable", "normal"],
    ["genial", "perfecto", "sin problemas", "muy bueno", "recomendable"],
)
TOPIC_KEYWORDS = (
    ["envío", "paquete", "caja", "repartidor"],
    ["batería", "cable", "pantalla", "cargador"],
    ["talla", "tela", "costura", "color"],
)
STOP_WORDS = ["el", "la", "con", "muy", "más", "sin", "nada", "con"]
HOT_TEXT = "Todo bien"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\xa0\u3000\x1f",
    "<br><p>",
    "\u200b",
    "NA",
    "null",
    "\\N",
    "el la con",
    "Todo  bien<br>",
    "¡NUNCA más, sí/no! no2 nada² _no 𝐀no",
    'dijo "roto", a\\b\r\nfatal\rcaja\n',
    "x < y <> genial <b\nclass='fatal roto'>perfecto</b> < sin cerrar",
    "İNO ΟΔΟΣ envió 包装 👍👍 it's «caja» a\xa0b \0",
    "palabra desconocida " * 3,
    "no funciona la caja, fatal " * 600,
]


def _make_review_text(rng: random.Random, sentiment: int) -> str:
    words = rng.choices(rng.choice(TOPIC_KEYWORDS), k=rng.randint(1, 4)) + rng.choices(
        STOP_WORDS, k=2
    )
    words += (
        rng.choices(SENTIMENT_PHRASES[sentiment], k=2)
        + rng.choices(rng.choice(SENTIMENT_PHRASES))
        + [f"raro{rng.randrange(200)}"]
    )
    rng.shuffle(words)
    return " ".join(words * rng.choice([1, 1, 1, 5])).capitalize() + "."


def reviews() -> list[tuple]:
    """Generate skewed reviews: a third of the rows share one text, product and category."""
    rng = random.Random(1)
    splits = ["train"] * 6 + ["validation"] * 2 + ["test"] * 2
    categories = ["ropa", "cocina", "Ropa", "", None]
    rows = []
    for _ in range(260):
        label = rng.randrange(5)
        text = _make_review_text(rng, [0, 0, 1, 2, 2][label])
        rows.append(
            (
                text,
                label,
                rng.choice(splits),
                rng.choice([None, *range(30)]),
                rng.choice(categories),
            )
        )
    rows += [
        (HOT_TEXT, rng.choice([2, 3, 4, 4]), rng.choice(splits), 7, "ropa")
        for _ in range(150)
    ]
    rows += [
        (text, i % 5, split, 1, "ropa")
        for i, text in enumerate(EDGE_CASE_TEXTS)
        for split in ("validation", "test")
    ]
    rows += [
        (text, i % 5, "train", 2, "cocina")
        for i, text in enumerate(EDGE_CASE_TEXTS)
        if i % 3 != 2
    ]
    rows += [
        ("genial", label, "train", 3, "ropa")
        for label in (None, -1, 5, 2**31 - 1, -(2**31))
    ]
    rows += [
        ("genial", 4, split, 3, " ") for split in (None, "Train", "test ", "dev", "")
    ]
    rows += [
        (" ".join(phrases * 3), label, "validation", 5, "ropa")
        for phrases in SENTIMENT_PHRASES
        for label in (0, 4)
    ]
    rows += [("solo quejas", 0, "train", 4, "sin elogios")]
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-(2**40), 2**40), len(rows) - 2)]
    return [(review_id, *row) for review_id, row in zip(ids, rows)]


def submissions() -> list[tuple]:
    """Generate skewed submissions: a third of the rows are duplicates of one submission."""
    rng = random.Random(2)
    start = datetime(2025, 1, 27, 22, 45, tzinfo=UTC)
    delays = [
        timedelta(seconds=seconds)
        for seconds in (5, 3600, 3600.000001, 9 * 86400, -86400)
    ]
    texts = (
        [_make_review_text(rng, rng.randrange(3)) for _ in range(120)]
        + EDGE_CASE_TEXTS * 2
        + [HOT_TEXT] * 10
    )
    rows = []
    for i, text in enumerate(texts):
        received_at = start + timedelta(minutes=rng.randrange(20_000))
        submitted_at = None if i % 17 == 16 else received_at - rng.choice(delays)
        stars = rng.choice([None, 0, 1, 2, 3, 4, 5, 6])
        product_id = rng.choice([None, 999, *range(30)])
        category = rng.choice(["ropa", "ropa", "", None])
        rows.append(
            (
                2**40 - 3 * i,
                text,
                stars,
                product_id,
                category,
                submitted_at,
                received_at,
            )
        )
    rows.append(
        (
            1,
            None,
            3,
            1,
            "ropa",
            None,
            datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
        )
    )
    rows += rng.choices(rows, k=12) + [rows[0]] * 80
    return rng.sample(rows, len(rows))


def delivery_lines() -> list[tuple]:
    rng = random.Random(3)
    existing_ids = [row[0] for row in reviews()]
    splits = ["train", "train", "validation", "test"]
    records = [
        (
            rng.choice(splits),
            {"review_id": review_id, "text": _make_review_text(rng, 2), "label": 4},
        )
        for review_id in rng.choices([*existing_ids[:25], *range(25)], k=60)
    ]
    records += [
        (
            "train",
            {
                "review_id": 100,
                "text": "recién llegado",
                "label": 3,
                "product_id": 2**63 - 1,
                "extra": [1],
            },
        ),
        (
            "train",
            {
                "label": 3,
                "text": "recién <b>llegado",
                "review_id": 101,
                "product_category": "bebé",
            },
        ),
        ("test", {"review_id": 102, "text": " recién  llegado", "label": 1}),
        ("test", {"review_id": 102, "text": "recién llegado", "label": 1}),
        ("test", {"review_id": 103, "text": "solo quejas", "label": 0}),
        ("test", {"review_id": 104, "text": "solo quejas", "label": 9}),
        ("test", {"review_id": 105, "text": HOT_TEXT, "label": 4}),
        ("train", {"review_id": existing_ids[30], "text": None, "label": None}),
        ("train", {"review_id": 106, "text": "<br>", "label": 2}),
        ("dev", {"review_id": 107, "text": "archivo suelto", "label": 2}),
    ]
    invalid_records = [
        {"review_id": "1"},
        {"review_id": 1.0},
        {"review_id": 2**63},
        {"review_id": None},
        {},
        [],
        None,
        5,
    ]
    invalid_records += [
        {"review_id": 1, **field}
        for field in (
            {"label": 2**31},
            {"label": "2"},
            {"text": 5},
            {"product_id": True},
        )
    ]
    lines = [
        (split, json.dumps(record))
        for split, record in records + [("train", record) for record in invalid_records]
    ]
    lines += [
        ("train", malformed)
        for malformed in (
            None,
            "",
            '{"review_id": 1',
            '{"review_id": 1} x',
            "{'review_id': 1}",
        )
    ]
    rows = [
        (10 * i - 200, f"d{i % 3}/{split}.jsonl", line)
        for i, (split, line) in enumerate(lines)
    ]
    rows += [
        (9_000, "train.jsonl", '{"review_id": 108}'),
        (9_001, "d0/train.jsonl.tmp", '{"review_id": 109}'),
    ]
    return rng.sample(rows, len(rows))


def word_vector_lines() -> list[tuple]:
    rng = np.random.default_rng(4)

    def make_vector_text(size: int = 300) -> str:
        return " ".join(f"{value:.3f}" for value in rng.normal(0, 0.1, size))

    words = sorted(
        {
            word
            for phrases in (*SENTIMENT_PHRASES, *TOPIC_KEYWORDS)
            for phrase in phrases
            for word in phrase.split()
        }
    )
    lines = [
        "40 300",
        *(
            f"{word} {make_vector_text()}"
            for word in [*words, "caja", "Todo", "<OOV>", "a\xa0b"]
        ),
    ]
    lines += [
        f"el {make_vector_text()} \r",
        f"la {make_vector_text(297)} +1e-2 .5 -3.",
        "con" + " 0" * 300,
    ]
    lines += [
        f"fatal {make_vector_text(299)} {invalid_value}"
        for invalid_value in (
            "nan",
            "0,5",
            "1e39",
            "1f",
            "0x1",
            " 1",
            "1 1",
            "Infinity",
        )
    ]
    lines += [None, "", f" {make_vector_text()}", f"genial {make_vector_text(299)}"]
    return [(5 * i, line) for i, line in enumerate(lines)][::-1]


def network_weights() -> list[tuple]:
    rng = np.random.default_rng(5)
    tensors = {
        name: rng.normal(0, 0.8, shape)
        for name, shape in Gru(skip_padding=False).shapes(300).items()
    }
    tensors["recurrent_kernel"] /= 10
    tensors["output_kernel"] *= 3
    tensors["input_bias"][0, :64] += 3
    return [
        (name, *matrix.shape, matrix.ravel().tolist())
        for name, matrix in tensors.items()
    ]


def metric_files() -> list[tuple]:
    valid_metrics = {
        "accuracy": 0.5,
        "f1_macro": 0.61,
        "f1_per_class": {"NEGATIVO": 0.7, "POSITIVO": 1},
        "inference_time_s": 1e-6,
        "confusion_matrix": [[1, 2, 3], [4, 5, 6], [7, 8, 2**40]],
        "training_epochs": 7,
    }
    mistyped_metrics = {
        "f1_macro": 1,
        "accuracy": "0.5",
        "f1_per_class": [1],
        "confusion_matrix": [["1"]],
        "training_epochs": 2.5,
    }
    runs = {
        "tie": (valid_metrics, valid_metrics),
        "nested/gru_wins": (valid_metrics, mistyped_metrics),
        "nb_wins": (valid_metrics, {"f1_macro": 0.60999}),
        "unusable": ({"f1_macro": "0.9", "accuracy": 0.9}, {}),
    }
    rows = [
        (f"{run}/{model}_metrics.json", json.dumps(metrics, indent=2))
        for run, run_metrics in runs.items()
        for model, metrics in zip(("naive_bayes", "gru"), run_metrics)
    ]
    return rows + [
        ("cut/naive_bayes_metrics.json", '{"f1_macro": 0.9, "acc'),
        ("cut/gru_metrics.json", '{"f1_macro": 0.2}'),
        ("lonely/gru_metrics.json", None),
        ("tie/gru_metrics.json.bak", '{"f1_macro": 0.99}'),
        ("gru_metrics.json", '{"f1_macro": 0.99}'),
    ]


@cache
def tables() -> dict[str, list[tuple]]:
    sample_sizes = {"train": 20, "validation": 5, "test": 4, "dev": 9}
    return {
        "reviews_raw": reviews(),
        "submissions": submissions(),
        "delivery_lines": delivery_lines(),
        "word_vector_lines": word_vector_lines(),
        "network_weights": network_weights(),
        "stop_words": [(word,) for word in STOP_WORDS],
        "topic_names": [
            ("topic_0", "Envío"),
            ("topic_1", "Tallas y 'telas'"),
            ("topic_3", None),
            ("topic_7", "Viejo"),
        ],
        "sample_sizes": [
            (split, class_id, n)
            for split, n in sample_sizes.items()
            for class_id in range(3)
            if (split, class_id) != ("test", 1)
        ],
        "metric_files": metric_files(),
    }


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        (column, _ARROW_TYPES[sql_type])
        for column, sql_type in map(str.split, SCHEMAS[name].split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write(folder: Path, **overrides: list[tuple]) -> str:
    for name, rows in (tables() | overrides).items():
        pq.write_table(to_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)

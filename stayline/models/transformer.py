"""Score texts with a pretrained transformer classifier, using batch inference on the executors."""

from __future__ import annotations

import json
import os
import sys
from collections.abc import Callable, Sequence

import numpy as np
from pyspark import SparkFiles, cloudpickle
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from stayline.errors import InvalidInputError, MissingTableError
from stayline.operators.sentiment import Scorer, signed_confidence
from stayline.sources import files

# Maps a batch of texts to their predicted labels and the confidence in each label.
Classifier = Callable[[list[str]], tuple[Sequence[str], Sequence[float]]]

MODEL_FILES = ("model.onnx", "tokenizer.json", "config.json")
INFERENCE_BATCH_SIZE = 1_024

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def classifier_scorer(
    load_classifier: Callable[[], Classifier],
    engine: str = "transformer",
    positive_label: str | None = None,
) -> Scorer:
    """Wrap a binary classifier in a scorer that adds ``label``, ``confidence`` and a signed score.

    ``load_classifier`` runs once per Python worker. A model failure fails the job, because a
    per-task fallback would mix two sentiment scales in one table.
    """

    def make_predictor() -> Callable[[np.ndarray], dict[str, np.ndarray]]:
        classify = load_classifier()

        def predict(texts: np.ndarray) -> dict[str, np.ndarray]:
            distinct_texts, inverse_indices = np.unique(texts, return_inverse=True)
            labels, confidences = classify(distinct_texts.tolist())
            return {
                "label": np.array(labels, object)[inverse_indices],
                "confidence": np.array(confidences, float)[inverse_indices],
            }

        return predict

    prediction_schema = (
        StructType().add("label", StringType()).add("confidence", DoubleType())
    )
    predict_udf = predict_batch_udf(
        make_predictor, return_type=prediction_schema, batch_size=INFERENCE_BATCH_SIZE
    )

    def score(texts: DataFrame) -> DataFrame:
        signed_score = signed_confidence(
            F.col("label"), F.col("confidence"), positive_label
        )
        return (
            texts.withColumn("_verdict", predict_udf(F.coalesce("text", F.lit(""))))
            .select(*texts.columns, "_verdict.*")
            .withColumn("sentiment_score", signed_score)
        )

    return Scorer(engine, score)


def onnx_scorer(
    spark: SparkSession, model_folder: str, positive_label: str | None = None
) -> Scorer:
    """Build a scorer from an ONNX sequence classifier in a folder accessible to the executors.

    A model on a mounted disk is read in place. A remote model is copied once to each executor.
    The model must have two labels. ``positive_label`` is required unless exactly one of them
    contains "POS" (case-insensitive).
    """
    paths = {name: files.join(model_folder, name) for name in MODEL_FILES}
    missing_files = [
        name for name, path in paths.items() if not files.exists(spark, path)
    ]
    if missing_files:
        raise MissingTableError(
            f"The model in {model_folder} lacks {', '.join(missing_files)}"
        )
    resolved_label = _resolve_positive_label(
        files.read_json(spark, paths["config.json"]) or {}, positive_label
    )
    if local_path := files.mounted_path(spark, model_folder):
        return classifier_scorer(
            lambda: OnnxClassifier(local_path), positive_label=resolved_label
        )
    spark.sparkContext.addFile(model_folder, recursive=True)
    name = os.path.basename(files.join(model_folder))
    return classifier_scorer(
        lambda: OnnxClassifier(SparkFiles.get(name)), positive_label=resolved_label
    )


def _resolve_positive_label(config: dict, positive_label: str | None) -> str:
    labels = list(config.get("id2label", {}).values())
    matches = [
        label
        for label in labels
        if (label == positive_label if positive_label else "POS" in label.upper())
    ]
    if len(labels) != 2 or len(matches) != 1:
        raise InvalidInputError(
            f"A sentiment model needs two labels, one of them the positive_label; it has {labels}"
        )
    return matches[0]


class OnnxClassifier:
    """A tokenizer and an ONNX model, loaded from a local folder.

    Texts over the maximum sequence length are split into consecutive windows. Their logits are
    averaged, weighted by length, so the end of a long ticket counts as much as its start.
    """

    def __init__(self, folder: str, batch_windows: int = 32) -> None:
        import onnxruntime
        import tokenizers

        model_path, tokenizer_path, config_path = (
            os.path.join(folder, f) for f in MODEL_FILES
        )
        with open(config_path, encoding="utf-8") as config_file:
            config = json.load(config_file)
        self.labels = {int(index): label for index, label in config["id2label"].items()}
        self.pad_id = config.get("pad_token_id") or 0
        self.batch_windows = batch_windows

        self.tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path)
        self.tokenizer.no_padding()
        self.tokenizer.enable_truncation(
            min(config.get("max_position_embeddings", 512), 512)
        )

        # Use a single thread, since Spark already runs one task per core.
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self.network = onnxruntime.InferenceSession(
            model_path, options, providers=["CPUExecutionProvider"]
        )

    def __call__(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        windows = [
            (text_index, chunk.ids or [self.pad_id])
            for text_index, encoding in enumerate(map(self.tokenizer.encode, texts))
            for chunk in (encoding, *encoding.overflowing)
        ]
        # Batch windows of similar length together to reduce padding.
        windows.sort(key=lambda window: len(window[1]))
        logits = np.zeros((len(texts), len(self.labels)))
        token_counts = np.zeros((len(texts), 1))
        for start in range(0, len(windows), self.batch_windows):
            text_indices, token_ids = zip(*windows[start : start + self.batch_windows])
            lengths = np.array([[len(window)] for window in token_ids])
            np.add.at(
                logits, list(text_indices), self._logits(token_ids, lengths) * lengths
            )
            np.add.at(token_counts, list(text_indices), lengths)
        logits /= token_counts
        confidences = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        return [self.labels[index] for index in logits.argmax(axis=1)], confidences

    def _logits(self, windows: Sequence[list[int]], lengths: np.ndarray) -> np.ndarray:
        attention_mask = np.arange(lengths.max()) < lengths
        input_ids = np.full(attention_mask.shape, self.pad_id, np.int64)
        input_ids[attention_mask] = np.concatenate(windows)
        available_inputs = {
            "input_ids": input_ids,
            "attention_mask": attention_mask.astype(np.int64),
            "token_type_ids": np.zeros_like(input_ids),
        }
        inputs = {
            spec.name: available_inputs[spec.name] for spec in self.network.get_inputs()
        }
        return self.network.run(None, inputs)[0]

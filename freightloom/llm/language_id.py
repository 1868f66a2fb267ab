"""Language identification using averaged subword embeddings and a linear softmax classifier.

The model follows Joulin et al., "Bag of tricks for efficient text classification", 2016. A text is represented by
the mean embedding of its words' hashed character n-grams. Spark builds training examples from a bounded sample,
the model is fitted on the driver with stochastic gradient descent, and Spark then runs inference on the full texts.

Mean pooling discards text length, so the logits are damped for short texts. The damping, the softmax temperature
and the acceptance threshold are all calibrated on held-out documents.
"""

from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit, shiftrightunsigned, xxhash64

from freightloom.llm.batches import map_chunks, numbers, with_text_columns
from freightloom.llm.ragged import Ragged, mix64
from freightloom.llm.saving import load_arrays, save_arrays
from freightloom.llm.words import Words

UNDETERMINED = "und"
SUBWORD_LENGTHS = 4
_CALIBRATION_SHARE = 8
_TEMPERATURES = np.geomspace(0.25, 4, 13)
_DAMPINGS = (0, 8, 16, 32, 64, 128, 256)


@dataclass(frozen=True)
class Training:
    """Training hyperparameters. These bound memory usage and model size regardless of corpus size."""

    max_documents: int = 6000
    """Maximum sample size, split equally across languages."""
    max_languages: int = 500
    """Maximum number of distinct labels. Exceeding it is an error, as the column is unlikely to hold languages."""
    examples_per_document: int = 4
    subwords_per_example: int = 128
    buckets: int = 1 << 17
    dimensions: int = 16
    steps: int = 60_000
    learning_rate: float = 1.0
    precision: float = 0.99
    """Target fraction of accepted predictions that are correct."""


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    damping: float = 0.0
    """The number of subwords at which a text's logits are halved."""
    accept_from: float = 0.5

    def save(self, spark: SparkSession, path: str) -> None:
        save_arrays(spark, path, **asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        fields = {
            name: array if array.ndim else array.item()
            for name, array in load_arrays(spark, path).items()
        }
        return cls(**fields | {"languages": tuple(fields["languages"].tolist())})

    def probabilities(self, logits: np.ndarray, n_subwords: np.ndarray) -> np.ndarray:
        damping_factor = n_subwords / np.maximum(n_subwords + self.damping, 1)
        return _softmax(logits * damping_factor[:, None] / self.temperature)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the predicted language ``lang_pred``, its calibrated probability ``score``, and an ``accepted`` flag.

        Only the text is used, so ids may be null or duplicated. Ties are broken alphabetically by language.
        Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
        Existing columns with these names are overwritten, and empty input gives empty output. Requires no shuffle.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self._folded())

        def predict_batch(texts: pa.Array) -> dict:
            return broadcast_model.value.predict(texts)

        return with_text_columns(
            docs, predict_batch, lang_pred="string", score="double", accepted="boolean"
        )

    def predict(self, texts: pa.Array) -> dict:
        preds = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        if self.languages:
            words = Words.of(texts)
            subwords = _hash_subwords(words.vocabulary, len(self.embeddings))
            n_subwords = words.codes.sums(subwords.sizes[words.codes.values])
            word_sums = (
                subwords.sums(column[subwords.values]).astype(float)
                for column in self.embeddings.T
            )
            text_sums = np.column_stack(
                [words.codes.sums(column[words.codes.values]) for column in word_sums]
            )
            probs = self.probabilities(
                text_sums / np.maximum(n_subwords, 1)[:, None] @ self.weights,
                n_subwords,
            )
            has_letter = numbers(pc.match_substring_regex(texts, r"\p{L}"))
            preds = np.where(has_letter, probs.argmax(axis=1), -1)
            scores = probs.max(axis=1) * has_letter
        names = np.array([*self.languages, UNDETERMINED], object)
        return {
            "lang_pred": pa.array(names[preds], pa.string()),
            "score": scores,
            "accepted": scores > self.accept_from,
        }

    def _folded(self) -> "LanguageModel":
        """Fold the linear layer into the embeddings if that shrinks them. The layer commutes with mean pooling."""
        if len(self.languages) >= len(self.weights):
            return self
        return replace(
            self,
            embeddings=self.embeddings @ self.weights,
            weights=np.eye(len(self.languages)),
        )


def train_language_model(
    docs: DataFrame, training: Training = Training()
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``training.max_documents`` rows, sampled by a hash of both.

    Rows with a null language or no letters are ignored, and duplicates are dropped. The result does not
    depend on row order or partitioning.
    """
    sample_df = _sample_documents(docs, training)
    schema = "ticket long, lang string, subwords array<int>, n_subwords array<long>"
    examples_df = map_chunks(
        sample_df, partial(_sample_examples, training=training), schema
    )
    table = (
        examples_df.orderBy("ticket")
        .limit(training.max_documents)
        .toArrow()
        .sort_by("ticket")
        .combine_chunks()
    )

    languages, labels = np.unique(
        np.array(table["lang"].to_pylist(), object), return_inverse=True
    )
    labels = np.repeat(labels, training.examples_per_document)
    examples = (
        pc.list_flatten(table["subwords"])
        .to_numpy()
        .reshape(-1, training.subwords_per_example)
    )
    n_subwords = pc.list_flatten(table["n_subwords"]).to_numpy()

    # Hold out every eighth document per language, so a rare language keeps its first documents for training.
    holdout = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        doc_indices = (
            np.arange(np.count_nonzero(labels == label))
            // training.examples_per_document
        )
        holdout[labels == label] = (
            doc_indices % _CALIBRATION_SHARE == _CALIBRATION_SHARE - 1
        )

    params = _fit_sgd(examples[~holdout], labels[~holdout], len(languages), training)
    model = LanguageModel(tuple(languages), *params)
    if not holdout.any():
        return model
    return _calibrate(
        model,
        examples[holdout],
        n_subwords[holdout],
        labels[holdout],
        training.precision,
    )


def _sample_documents(docs: DataFrame, training: Training) -> DataFrame:
    labelled_df = docs.select(
        col("lang").cast("string"), col("text").cast("string")
    ).dropna(subset="lang")
    counts = (
        labelled_df.groupBy("lang").count().limit(training.max_languages + 1).collect()
    )
    if len(counts) > training.max_languages:
        raise ValueError(
            f"Column lang has more than {training.max_languages} distinct values."
        )
    rates = [
        lit(value)
        for lang, count in counts
        for value in (lang, training.max_documents / len(counts) / count)
    ]
    sampling_rate = create_map(*rates)[col("lang")] if counts else lit(0.0)
    hashed_df = labelled_df.withColumn(
        "ticket", shiftrightunsigned(xxhash64("lang", "text"), 1)
    )
    sample_df = hashed_df.filter(
        col("ticket") / 2.0**63 <= sampling_rate
    ).dropDuplicates(["ticket"])
    # Rehash so that truncating the sample to max_documents is not biased towards any language.
    return sample_df.withColumn("ticket", xxhash64("ticket"))


def _hash_subwords(vocabulary: pa.Array, n_buckets: int) -> Ragged:
    """Return each word's n-gram hash buckets, using its lowercased letters with spaces as boundary markers."""
    letters = pc.utf8_lower(
        pc.replace_substring_regex(vocabulary.view(pa.string()), r"[^\p{L}\p{M}]+", "")
    )
    lengths = numbers(pc.utf8_length(letters)).astype(np.int64)
    code_points = np.frombuffer(
        Ragged.of_texts(letters).values.tobytes().decode().encode("utf-32-le"), "<u4"
    )

    # Pad each word with one leading space and enough trailing spaces that no n-gram overlaps the next word.
    padded_lengths = lengths + SUBWORD_LENGTHS
    word_offsets = np.cumsum(padded_lengths) - padded_lengths
    padded = np.full(padded_lengths.sum(), ord(" "), np.uint64)
    padded[Ragged.ranges(word_offsets + 1, lengths).values] = code_points
    ngram_starts = Ragged.ranges(word_offsets, np.where(lengths > 0, lengths + 1, 0))

    hashes = np.zeros(len(ngram_starts.values), np.uint64)
    bucket_ids = np.empty((len(hashes), SUBWORD_LENGTHS), np.int32)
    for offset in range(SUBWORD_LENGTHS):
        hashes = mix64(hashes + padded[ngram_starts.values + offset])
        bucket_ids[:, offset] = (hashes >> np.uint64(32)) * np.uint64(
            n_buckets
        ) >> np.uint64(32)
    return Ragged(bucket_ids.ravel(), ngram_starts.offsets * SUBWORD_LENGTHS)


def _sample_examples(sample: pa.RecordBatch, training: Training) -> dict:
    """Build fixed-size examples by sampling subwords evenly from random spans, from one word up to the full text."""
    words = Words.of(sample["text"])
    subwords = _hash_subwords(words.vocabulary, training.buckets)
    sizes = subwords.sizes[words.codes.values]
    has_subwords = words.codes.sums(sizes) > 0
    valid_words = Ragged.of_sizes(
        words.codes.values[sizes > 0], words.codes.sums(sizes > 0)[has_subwords]
    )
    offsets = np.append(0, np.cumsum(sizes[sizes > 0]))

    doc_hashes = numbers(sample["ticket"])[has_subwords]
    random_bits = mix64(
        doc_hashes[:, None, None]
        ^ np.arange(2 * training.examples_per_document).reshape(2, -1)
    )
    length_exponents, start_fractions = (
        (random_bits >> np.uint64(11)) / 2.0**53
    ).transpose(1, 0, 2)
    n_words = valid_words.sizes[:, None]
    span_lengths = np.rint(n_words**length_exponents).astype(np.int64)
    span_starts = valid_words.starts[:, None] + (
        start_fractions * (n_words - span_lengths + 1)
    ).astype(np.int64)
    n_subwords = offsets[span_starts + span_lengths] - offsets[span_starts]

    # A golden-ratio low-discrepancy sequence covers the span evenly without aliasing with the n-gram lengths.
    fractions = (
        np.arange(1, training.subwords_per_example + 1) * (np.sqrt(5) - 1) / 2 % 1
    )
    positions = offsets[span_starts][:, :, None] + (
        fractions * n_subwords[:, :, None]
    ).astype(np.int64)
    word_indices = np.searchsorted(offsets, positions, "right") - 1
    bucket_ids = subwords.values[
        subwords.starts[valid_words.values[word_indices]]
        + positions
        - offsets[word_indices]
    ]

    def flatten_per_document(values: np.ndarray) -> pa.Array:
        return Ragged.of_sizes(
            values.ravel(), np.full(len(values), np.prod(values.shape[1:]))
        ).to_lists()

    return {
        "ticket": doc_hashes,
        "lang": sample["lang"].filter(has_subwords),
        "subwords": flatten_per_document(bucket_ids),
        "n_subwords": flatten_per_document(n_subwords),
    }


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _fit_sgd(
    examples: np.ndarray, labels: np.ndarray, n_classes: int, training: Training
) -> tuple[np.ndarray, ...]:
    """Run per-example SGD with linear learning rate decay. Embeddings start at 0, so unseen subwords are neutral."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((training.buckets, training.dimensions), np.float32)
    weights = rng.normal(
        0, training.dimensions**-0.5, (training.dimensions, n_classes)
    ).astype(np.float32)
    steps = training.steps if n_classes > 1 else 0
    for step, example_index in enumerate(
        np.resize(rng.permutation(len(labels)), steps)
    ):
        vectors = embeddings.take(examples[example_index], axis=0)
        hidden = vectors.sum(axis=0) / len(vectors)
        gradient = _softmax(hidden @ weights)
        gradient[labels[example_index]] -= 1
        gradient *= training.learning_rate * (1 - step / steps)
        embeddings[examples[example_index]] = vectors - weights @ gradient / len(
            vectors
        )
        weights -= hidden[:, None] * gradient
    return embeddings, weights


def _calibrate(
    model: LanguageModel,
    examples: np.ndarray,
    n_subwords: np.ndarray,
    labels: np.ndarray,
    precision: float,
) -> LanguageModel:
    """Grid-search temperature and damping by likelihood, then pick the lowest threshold that meets ``precision``."""
    logits = (
        np.array(
            [model.embeddings[example].mean(axis=0) for example in examples], float
        )
        @ model.weights
    )

    def log_likelihood(candidate: LanguageModel) -> float:
        return np.log(
            candidate.probabilities(logits, n_subwords)[np.arange(len(labels)), labels]
            + 1e-3
        ).sum()

    grid = product(_TEMPERATURES, _DAMPINGS)
    model = max(
        (replace(model, temperature=t, damping=d) for t, d in grid), key=log_likelihood
    )
    probs = model.probabilities(logits, n_subwords)
    confidence_order = np.argsort(-probs.max(axis=1), kind="stable")
    precision_at_k = np.cumsum(
        (probs.argmax(axis=1) == labels)[confidence_order]
    ) / np.arange(1, len(labels) + 1)
    n_accepted = np.flatnonzero(precision_at_k >= precision).max(initial=-1) + 1
    threshold = probs[confidence_order[n_accepted:]].max(initial=model.accept_from)
    return replace(model, accept_from=float(threshold))

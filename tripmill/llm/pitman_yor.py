"""A hierarchical Pitman-Yor bigram language model (Teh, 2006), with distributed training and scoring.

In Chinese restaurant process terms, each context word has a *restaurant*. Its customers are the
tokens that follow it, seated at tables that each serve one word, or *dish*. Every table sends a
customer to the parent restaurant shared by all contexts. The parent has one table per vocabulary
word, and its probability of opening a new table is the out-of-vocabulary (OOV) probability.

A Gibbs sweep first samples a weight for each restaurant and each parent dish. Given these weights,
the table counts of all bigrams are independent and are resampled in parallel. Predictions are
averaged over the final sweeps. No word is pruned, and bigrams and vocabulary are never collected
to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    explode,
    flatten,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    transform,
)

from tripmill.llm.arrays import mix64, run_starts
from tripmill.llm.bigram_grid import CELL_BYTES, Grid, pack_blocks, unpack_blocks
from tripmill.llm.corpus import deduplicate_by_id, select_texts
from tripmill.llm.seating import draw_tables, sample_log_gamma
from tripmill.operators.rows import union_all
from tripmill.operators.sizing import broadcast_if_small
from tripmill.sinks.scratch import materialize, scratch_tables

_TOKENS_PER_TASK = 1_500_000
_SCORE_SUM_TYPES = dict(
    doc_id="long", n_tokens="long", n_known="long", base_score="double", score="double"
)


@dataclass(frozen=True)
class SamplerConfig:
    """Gibbs sampler settings: discard ``burn_in`` sweeps, then keep the next ``samples`` sweeps.

    ``strength`` is every restaurant's concentration parameter. Discounts are estimated from the corpus.
    """

    burn_in: int = 3
    samples: int = 3
    strength: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, materialized as tables in shared storage.

    ``dishes`` holds packed blocks of ``context``, ``word`` and ``weight``: the bigram count minus
    the discount times its mean table count. ``vocabulary`` holds packed blocks of each ``token``
    with its ``count`` and, per sample, its restaurant's ``new_table`` weight and its ``parent``
    probability. ``loads`` holds the number of training ``tokens`` in each grid cell.
    """

    grid: Grid
    dishes: DataFrame
    vocabulary: DataFrame
    loads: DataFrame
    n_tokens: int
    n_words: int
    strength: float
    unknown_word: tuple[float, ...]


def train_language_model(
    docs: DataFrame,
    sampler: SamplerConfig = SamplerConfig(),
    cell_bytes: int = CELL_BYTES,
) -> LanguageModel:
    """Train a model on the text of every row, regardless of its id.

    Texts are split on whitespace, ASCII-lowercased and terminated with an end token. Null texts are
    treated as empty. A model trained on no rows assigns probability 1 to every text.
    """
    if sampler.samples < 1 or sampler.strength <= 0:
        raise ValueError("the sampler needs a sample and a positive strength")
    texts = select_texts(docs)
    grid = Grid.fitted_to(texts, cell_bytes)
    with scratch_tables(texts.sparkSession) as store:
        bigrams = materialize(grid.count_pairs(texts))
        # A singleton bigram always has one table, so only repeated bigrams need resampling.
        singletons = bigrams.filter("NOT repeated")
        repeated = bigrams.filter("repeated")
        word_counts = store(_word_counts(bigrams))
        loads = materialize(_cell_loads(bigrams))
        n_tokens, *bigram_count_freqs = _collect_sums(loads, "tokens", "once", "twice")
        n_words, n_shared, n_fixed_tables, *word_count_freqs = _collect_sums(
            word_counts,
            "1",
            "int(shared)",
            "if(shared, 0, served)",
            "int(count = 1)",
            "int(count = 2)",
        )
        sweep = _GibbsSweep(
            _estimate_discount(*bigram_count_freqs),
            _estimate_discount(*word_count_freqs),
            sampler,
        )

        initial_tables = transform(
            "customers", lambda n: ceil(F.pow(n, sweep.discount))
        )
        seating = repeated.withColumns(
            {"tables": initial_tables, "weight": _counts_to_weights("customers")}
        )

        def aggregate_table_counts(seating: DataFrame) -> tuple[DataFrame, int]:
            table_counts = store(_count_tables(seating, word_counts))
            return (
                table_counts,
                n_fixed_tables + _collect_sums(table_counts, "served")[0],
            )

        history = [aggregate_table_counts(seating)]
        for iteration in range(sampler.burn_in + sampler.samples):
            table_counts, n_tables = history[-1]
            table_counts = grid.spread(grid.slices(table_counts, n_shared))
            seating = store(sweep.reseat(seating, table_counts, n_tables, iteration))
            history.append(aggregate_table_counts(seating))

        samples = history[-sampler.samples :]
        oov_weight = sampler.strength + sweep.parent_discount * n_words
        oov_probs = tuple(
            oov_weight / (sampler.strength + n_tables) for _, n_tables in samples
        )
        slices = grid.slices(sweep.predictive(word_counts, samples), n_words)
        per_sample = {name: flatten(name) for name in ("new_table", "parent")}
        columns = ["cell", "context", "word", "weight"]
        singleton_weights = singletons.withColumn(
            "weight", _counts_to_weights("customers", less=sweep.discount)
        )
        return LanguageModel(
            grid,
            singleton_weights.select(*columns).union(
                materialize(seating.select(*columns))
            ),
            materialize(slices.withColumns(per_sample)),
            loads,
            n_tokens,
            n_words,
            sampler.strength,
            oov_probs,
        )


def _collect_sums(df: DataFrame, *exprs: str) -> tuple[int, ...]:
    return tuple(
        df.selectExpr(*(f"coalesce(sum({expr}), 0)" for expr in exprs)).first()
    )


def _estimate_discount(n_once: int, n_twice: int) -> float:
    """Return the leave-one-out estimate of Ney et al. (1994), clamped away from 0 and 1."""
    return min(max((n_once + 1) / (n_once + 2 * n_twice + 2), 0.05), 0.95)


def _counts_to_weights(counts_col: str, less: float = 0.0) -> Column:
    return transform(counts_col, lambda count: count - less)


def _explode_by_token(bigrams: DataFrame, value_col: str) -> DataFrame:
    """Emit each bigram's ``value_col`` twice: with its context as ``token``, then with its word."""
    entries = bigrams.select(inline(arrays_zip("context", "word", value_col)))
    roles = posexplode(array("context", "word")).alias("is_dish", "token")
    return entries.select(roles, value_col)


def _word_counts(bigrams: DataFrame) -> DataFrame:
    """Count each ``token`` and its singleton bigrams as context (``hosted``) and word (``served``).

    A token is ``shared`` if it appears in a repeated bigram.
    """
    return (
        _explode_by_token(bigrams, "customers")
        .groupBy("token")
        .agg(
            F.expr("sum(customers * is_dish) AS count"),
            F.expr("count_if(customers = 1 AND is_dish = 0) AS hosted"),
            F.expr("count_if(customers = 1 AND is_dish = 1) AS served"),
            F.expr("bool_or(customers > 1) AS shared"),
        )
    )


def _cell_loads(bigrams: DataFrame) -> DataFrame:
    agg_exprs = (
        "sum(n) AS tokens",
        "count_if(n = 1) AS once",
        "count_if(n = 2) AS twice",
    )
    counts = bigrams.select("cell", explode("customers").alias("n"))
    return counts.groupBy("cell").agg(*map(F.expr, agg_exprs))


def _count_tables(seating: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Sum the tables of each shared ``token`` as context (``hosted``) and as word (``served``)."""
    tables = _explode_by_token(seating, "tables")
    return (
        tables.selectExpr(
            "token", "tables * (1 - is_dish) AS hosted", "tables * is_dish AS served"
        )
        .union(word_counts.filter("shared").select("token", "hosted", "served"))
        .groupBy("token")
        .agg(F.sum("hosted").alias("hosted"), F.sum("served").alias("served"))
    )


@dataclass(frozen=True)
class _GibbsSweep:
    discount: float
    parent_discount: float
    sampler: SamplerConfig

    def reseat(
        self, seating: DataFrame, table_counts: DataFrame, n_tables: int, iteration: int
    ) -> DataFrame:
        """Resample each bigram's ``tables``, given the previous sweep's table counts and total."""
        discount, sampler = self.discount, self.sampler
        salts = mix64(
            mix64(np.array([sampler.seed]))
            + np.arange(3 * iteration, 3 * iteration + 3, 1, "u8")
        )
        sample_weight = (iteration >= sampler.burn_in) / sampler.samples

        def resample_cell(
            key: tuple, bigrams: pa.Table, token_stats: pa.Table
        ) -> pa.Table:
            context, word, customers = unpack_blocks(
                bigrams, "context", "word", "customers"
            )
            token, hosted, served = unpack_blocks(
                token_stats, "token", "hosted", "served"
            )

            def sample_log_weights(
                tokens: np.ndarray, shapes: np.ndarray, salt: np.uint64
            ) -> np.ndarray:
                encoded = pa.array(tokens).dictionary_encode()
                distinct = encoded.dictionary.to_numpy()
                seeds = mix64(distinct.view(np.uint64) + salt)
                return sample_log_gamma(shapes[_find_indices(distinct, token)], seeds)[
                    encoded.indices
                ]

            # Normalize the parent's gamma weights by their expected sum, since the sum barely varies.
            log_table_weights = (
                np.log(discount / (n_tables + sampler.strength))
                + sample_log_weights(
                    context, hosted + sampler.strength / discount, salts[0]
                )
                + sample_log_weights(word, served - self.parent_discount, salts[1])
            )
            seeds = mix64(_hash_pair(context, word) + salts[2])
            tables = draw_tables(customers, log_table_weights, discount, seeds)
            weight = (
                unpack_blocks(bigrams, "weight")[0] - discount * sample_weight * tables
            )
            cell_ids = np.full(len(word), key[0].as_py())
            columns = dict(context=context, word=word, customers=customers)
            return pa.table(
                pack_blocks(cell_ids, **columns, tables=tables, weight=weight)
            )

        seating = seating.select(
            "cell", "context", "word", "customers", "tables", "weight"
        )
        cogrouped = (
            seating.drop("tables").groupBy("cell").cogroup(table_counts.groupBy("cell"))
        )
        return cogrouped.applyInArrow(resample_cell, seating.schema.simpleString())

    def predictive(
        self, word_counts: DataFrame, samples: list[tuple[DataFrame, int]]
    ) -> DataFrame:
        """Return each ``token`` with its ``count`` and per-sample ``new_table`` and ``parent`` weights."""
        strength = self.sampler.strength
        new_table = []
        parent = []
        for i, (table_counts, n_tables) in enumerate(samples):
            hosted_col = f"hosted_{i}"
            served_col = f"served_{i}"
            word_counts = word_counts.join(
                table_counts.toDF("token", hosted_col, served_col), "token", "left"
            )
            new_table.append(strength + self.discount * coalesce(hosted_col, "hosted"))
            customers = coalesce(served_col, "served")
            parent.append((customers - self.parent_discount) / (strength + n_tables))
        weights = {"new_table": array(*new_table), "parent": array(*parent)}
        weight_cols = (
            column.cast("array<float>").alias(name) for name, column in weights.items()
        )
        return word_counts.select("token", "count", *weight_cols)


def score_texts(docs: DataFrame, model: LanguageModel, n_passes: int = 4) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` per ``doc_id``.

    ``score`` is the text's log10 probability under the model, treating all OOV words as one token.
    ``base_score`` is its log10 probability under a unigram model with add-one smoothing. Cells are
    processed in ``n_passes`` passes, so only one pass's shuffle data is on disk at a time.

    Null and empty texts consist of the end token, and long texts are not truncated. Identical texts
    get identical scores. Null and duplicate ids are handled as in ``deduplicate_by_id``. Empty
    input produces empty output.
    """
    texts = select_texts(deduplicate_by_id(docs))
    model_params = model.dishes.unionByName(
        model.grid.spread(model.vocabulary), allowMissingColumns=True
    )
    base_total = model.n_tokens + model.n_words + 1
    scorer = _Scorer(model.strength, model.unknown_word, base_total, model.grid.size**2)
    packed_schema = ", ".join(
        [
            "cell int",
            *(f"{name} array<{dtype}>" for name, dtype in _SCORE_SUM_TYPES.items()),
        ]
    )
    sums_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in _SCORE_SUM_TYPES.items()
    )
    # Salt skewed cells across several tasks, replicating the cell's model parameters to each.
    n_tasks = ceil(col("tokens") / _TOKENS_PER_TASK).cast("int").alias("tasks")
    skewed_cells = broadcast_if_small(
        model.loads.select("cell", n_tasks).filter("tasks > 1")
    )
    tasks_per_cell = coalesce("tasks", lit(1))

    def score_cell(tokens: pa.Table, params: pa.Table) -> pa.Table:
        return scorer.score(tokens, params)

    def score_pass(pass_idx: int) -> DataFrame:
        tokens = model.grid.route_tokens(texts, pass_idx, n_passes).join(
            skewed_cells, "cell", "left"
        )
        tokens = tokens.withColumn(
            "task", pmod(F.hash(col("doc_id")[0]), tasks_per_cell)
        )
        params = model_params.filter(col("cell") % n_passes == pass_idx).join(
            skewed_cells, "cell", "left"
        )
        params = params.withColumn(
            "task", explode(sequence(lit(0), tasks_per_cell - 1))
        )
        groups = [df.drop("tasks").groupBy("cell", "task") for df in (tokens, params)]
        scored = groups[0].cogroup(groups[1]).applyInArrow(score_cell, packed_schema)
        return scored.groupBy("cell").applyInArrow(_merge_partial_sums, sums_schema)

    with scratch_tables(texts.sparkSession) as store:
        partial_sums = union_all(
            [store(score_pass(pass_idx)) for pass_idx in range(n_passes)]
        )
        sums = [
            F.sum(name).alias(name) for name in _SCORE_SUM_TYPES if name != "doc_id"
        ]
        perplexity = F.pow(10, -col("score") / col("n_tokens"))
        return materialize(
            partial_sums.groupBy("doc_id")
            .agg(*sums)
            .withColumn("perplexity", perplexity)
        )


@dataclass(frozen=True)
class _Scorer:
    strength: float
    unknown_word: tuple[float, ...]
    base_total: int
    n_cells: int

    def score(self, tokens: pa.Table, params: pa.Table) -> pa.Table:
        """Compute per-document partial sums for one cell, packed into blocks by hashed ``doc_id``."""
        doc_id, context, word = unpack_blocks(tokens, "doc_id", "context", "word")
        token, count, new_table, parent = unpack_blocks(
            params, "token", "count", "new_table", "parent"
        )
        # Lookup misses return -1, so append a default entry with zero counts and the OOV weights.
        n_samples = len(self.unknown_word)
        weight = np.append(unpack_blocks(params, "weight"), 0)
        count = np.append(count, 0)
        new_table = np.append(
            new_table, np.float32([self.strength] * n_samples)
        ).reshape(-1, n_samples)
        parent = np.append(parent, np.float32(self.unknown_word)).reshape(-1, n_samples)

        mass = weight[
            _find_indices(
                _hash_pair(context, word),
                _hash_pair(*unpack_blocks(params, "context", "word")),
            )
        ]
        context, word = np.split(
            _find_indices(np.concatenate([context, word]), token), 2
        )
        mass += np.einsum("ij,ij->i", new_table[context], parent[word]) / n_samples
        starts = run_starts(doc_id)
        partial_sums = pack_blocks(
            mix64(doc_id[starts]) % self.n_cells,
            doc_id=doc_id[starts],
            n_tokens=np.diff(starts, append=len(doc_id)),
            n_known=np.add.reduceat(np.sign(count)[word], starts),
            base_score=np.add.reduceat(
                np.log10((count + 1) / self.base_total)[word], starts
            ),
            score=np.add.reduceat(
                np.log10(mass / (self.strength + count)[context]), starts
            ),
        )
        return pa.table(partial_sums)


def _merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
    """Aggregate packed blocks of partial sums into one row per document."""
    doc_id, *metrics = unpack_blocks(partial_sums, *_SCORE_SUM_TYPES)
    order = np.argsort(doc_id)
    starts = run_starts(doc_id[order])
    totals = (np.add.reduceat(values[order], starts) for values in metrics)
    return pa.table([doc_id[order[starts]], *totals], list(_SCORE_SUM_TYPES))


def _hash_pair(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix64(context) + word.view(np.uint64)


def _find_indices(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``values``, or -1 if it is missing."""
    return pc.index_in(keys, pa.array(values)).fill_null(-1).to_numpy()

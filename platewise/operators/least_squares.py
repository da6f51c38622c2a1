"""One step of alternating least squares: the best non-negative factors of one side, given the other's.

A key's factors depend on its ratings only through two sums. The ratings of a key that is too large for one
task are therefore cut into parts, whose sums are added before the key is solved, once. The result is the
same however the ratings are cut. MLlib's ``ALS`` is not used because it keeps all ratings of a key in one task.

A key's factors travel to every block that holds one of its ratings, so fewer blocks mean less to shuffle. Each
task therefore fits one setting to a large block, and blocks and factors travel as compressed arrays.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from platewise.operators.cones import as_matrix, row_slices
from platewise.storage import materialize

_KEY_ARRAYS = {"steps": np.int64, "sizes": np.int32, "is_split": np.bool_}
_PAIR_ARRAYS = {
    "partner": np.int32,
    "other_block": np.int32,
    "n": np.int64,
    "total": np.float64,
}
_BLOCK_ARRAYS = _KEY_ARRAYS | _PAIR_ARRAYS

# A message holds delta-encoded keys (``steps``) with either their factors or their partial sums from block ``part``.
# Many factors are zero, so ``values`` stores only the non-zero entries and the ``is_set`` bitmask marks their positions.
_MESSAGE_SCHEMA = pa.schema(
    {"task": pa.int32(), "is_result": pa.bool_(), "part": pa.int32()}
    | dict.fromkeys(("steps", "is_set", "values"), pa.binary())
)
_KEYS_PER_MESSAGE = 4_096
_FULL_EXCHANGES = 8


class Hyperparameters(NamedTuple):
    """A model's number of latent factors and its regularization per rating."""

    rank: int
    reg: float


@dataclass(frozen=True)
class RatingBlocks:
    """The ratings keyed by one side and partitioned into ``n_blocks`` blocks, with one task per block and setting.

    ``cells`` has ``block, idx, is_split, other, other_block, n, total``: each pair's rating count and sum, and
    its block on each side. ``blocks`` stores the same data as one row of arrays per block. The two sides
    exchange factors through messages, each addressed to a task.
    """

    cells: DataFrame
    blocks: DataFrame
    n_blocks: int
    has_split_keys: bool
    settings: Sequence[Hyperparameters]

    @classmethod
    def of(
        cls,
        cells: DataFrame,
        n_blocks: int,
        has_split_keys: bool,
        settings: Sequence[Hyperparameters],
    ) -> RatingBlocks:
        """Sort and materialize each block once, for reuse in every step."""
        schema = ", ".join(["block int", *(f"{name} binary" for name in _BLOCK_ARRAYS)])
        blocks = (
            cells.repartitionById(n_blocks, "block")
            .groupBy("block")
            .applyInArrow(_build_block, schema)
        )
        return cls(cells, materialize(blocks), n_blocks, has_split_keys, settings)

    @property
    def n_tasks(self) -> int:
        """The number of tasks per step. Tasks for the same setting have consecutive IDs."""
        return self.n_blocks * len(self.settings)

    def requests(self) -> DataFrame:
        """Return ``block, idx`` for the other side's keys whose factors each block needs."""
        required_keys = self.cells.select("block", col("other").alias("idx"))
        return required_keys.repartition(self.n_tasks, "idx").distinct()

    def parcels(self, requested_factors: DataFrame) -> DataFrame:
        """Encode messages from :meth:`requests` rows joined with the concatenated ``factors`` of all settings."""
        n_blocks = self.n_blocks
        end_offsets = list(itertools.accumulate(rank for rank, _ in self.settings))

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch = batch.sort_by("idx")
                keys, factors = batch["idx"].to_numpy(), as_matrix(
                    batch["factors"]
                ).astype(np.float32)
                messages = [
                    message
                    for block, rows in _group_indices_by_value(
                        batch["block"].to_numpy()
                    )
                    for setting_idx, setting_factors in enumerate(
                        np.hsplit(factors[rows], end_offsets[:-1])
                    )
                    for message in _encode_messages(
                        setting_idx * n_blocks + block, keys[rows], setting_factors
                    )
                ]
                yield pa.RecordBatch.from_pylist(messages, _MESSAGE_SCHEMA)

        return requested_factors.select("block", "idx", "factors").mapInArrow(
            encode_batches, from_arrow_schema(_MESSAGE_SCHEMA)
        )

    def solve(
        self, other_messages: DataFrame, *, onward: bool = True, as_result: bool = False
    ) -> DataFrame:
        """Solve this side, emitting messages for the next step if ``onward`` and for :meth:`factors` if ``as_result``."""
        n_blocks = self.n_blocks
        settings = self.settings
        has_split_keys = self.has_split_keys

        def solve_block(blocks: pa.Table, incoming: pa.Table) -> pa.Table:
            if not len(blocks):
                return _MESSAGE_SCHEMA.empty_table()
            (row,) = blocks.to_pylist()
            setting_idx, block_id = divmod(row["task"], n_blocks)
            block = {
                name: _decompress_array(row[name], dtype)
                for name, dtype in _BLOCK_ARRAYS.items()
            }
            keys = block["steps"].cumsum()
            is_split = block["is_split"]
            factors, sums = _solve_block(
                block,
                _decode_messages(incoming, settings[setting_idx].rank)[1],
                settings[setting_idx],
            )
            first_task, outgoing = setting_idx * n_blocks, []
            if onward:
                pair_key_idx = np.repeat(np.arange(len(keys)), block["sizes"])
                for target_block, pair_idx in _group_indices_by_value(
                    block["other_block"]
                ):
                    key_idx = pair_key_idx[pair_idx]
                    key_idx = key_idx[
                        (np.diff(key_idx, prepend=-1) > 0) & ~is_split[key_idx]
                    ]
                    outgoing += _encode_messages(
                        first_task + target_block, keys[key_idx], factors[key_idx]
                    )
            if onward and has_split_keys:
                for target_block in range(n_blocks):
                    outgoing += _encode_messages(
                        first_task + target_block, keys[is_split], sums, block_id
                    )
            if as_result:
                outgoing += _encode_messages(
                    row["task"], keys[~is_split], factors[~is_split], is_result=True
                )
                for owner_block, split_idx in _group_indices_by_value(
                    keys[is_split] % n_blocks
                ):
                    outgoing += _encode_messages(
                        first_task + owner_block,
                        keys[is_split][split_idx],
                        sums[split_idx],
                        block_id,
                        is_result=True,
                    )
            return pa.Table.from_pylist(outgoing, _MESSAGE_SCHEMA)

        task_ids = sequence("block", lit(self.n_tasks - 1), lit(n_blocks))
        blocks = self.blocks.withColumn("task", explode(task_ids))
        incoming = other_messages.where(~col("is_result"))
        return (
            self._by_task(blocks)
            .cogroup(self._by_task(incoming))
            .applyInArrow(solve_block, from_arrow_schema(_MESSAGE_SCHEMA))
        )

    def factors(self, solved: DataFrame) -> DataFrame:
        """Return ``idx, setting, factors`` from a step solved with ``as_result``. Settings are indexed from 0."""
        n_blocks, settings = self.n_blocks, self.settings

        def decode_factors(messages: pa.Table) -> pa.Table:
            setting_idx = messages["task"][0].as_py() // n_blocks
            keys, factors = _decode_messages(messages, settings[setting_idx].rank)
            offsets = np.arange(0, factors.size + 1, factors.shape[1], dtype=np.int32)
            factor_lists = pa.ListArray.from_arrays(offsets, factors.ravel())
            return pa.table(
                {
                    "idx": keys,
                    "setting": np.full(len(keys), setting_idx, np.int32),
                    "factors": factor_lists,
                }
            )

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    yield from decode_factors(
                        pa.table(batch.slice(row, 1))
                    ).to_batches()

        results = solved.where("is_result")
        schema = "idx long, setting int, factors array<float>"
        if self.has_split_keys:
            return self._by_task(results).applyInArrow(decode_factors, schema)
        return results.mapInArrow(decode_batches, schema)

    def _by_task(self, df: DataFrame) -> GroupedData:
        return df.repartitionById(self.n_tasks, "task").groupBy("task")


def solve_non_negative(gram: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Minimize ``x @ gram @ x / 2 - rhs @ x`` subject to ``x >= 0`` for a batch of positive definite problems."""
    identity = np.eye(rhs.shape[1])
    gram = gram + identity * _diagonal_jitter(np.einsum("kii->k", gram))[:, None, None]

    def solve_subproblem(
        indices: np.ndarray, is_free: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sub_gram, sub_rhs = gram[indices], rhs[indices]
        system = (
            sub_gram
            if is_free.all()
            else np.where(is_free[:, :, None] & is_free[:, None, :], sub_gram, identity)
        )
        candidate = np.linalg.solve(system, (sub_rhs * is_free)[:, :, None])
        return candidate[:, :, 0], (sub_gram @ candidate)[:, :, 0] - sub_rhs

    return _block_principal_pivoting(solve_subproblem, rhs)


def solve_few_pairs(
    vectors: np.ndarray, counts: np.ndarray, totals: np.ndarray, reg: float
) -> np.ndarray:
    """Give the non-negative factors of keys with equally many pairs, from their partners' ``vectors``.

    With ``reg`` above zero, a key's free factors are a weighted sum of its partners'. The weights take one
    equation per pair rather than one per factor, and most users have rated only a few places.
    """
    design = vectors * np.sqrt(counts)[:, :, None]
    ratings = (totals / np.sqrt(counts))[:, :, None]
    ridge = reg * counts.sum(axis=1)
    ridge = ridge + _diagonal_jitter(
        np.einsum("kpi,kpi->k", design, design) + design.shape[2] * ridge
    )

    def solve_subproblem(
        indices: np.ndarray, is_free: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sub_design = design[indices]
        penalty = ridge[indices, None]
        system = (sub_design * is_free[:, None, :]) @ sub_design.transpose(
            0, 2, 1
        ) + penalty[:, :, None] * np.eye(sub_design.shape[1])
        weighted_sum = np.einsum(
            "kp,kpi->ki", np.linalg.solve(system, ratings[indices])[:, :, 0], sub_design
        )
        return np.where(is_free, weighted_sum, 0), -penalty * weighted_sum

    return _block_principal_pivoting(
        solve_subproblem, np.einsum("kp,kpi->ki", totals, vectors)
    )


def _diagonal_jitter(trace: np.ndarray) -> np.ndarray:
    """Return a small diagonal offset that keeps a system non-singular without regularization."""
    return 1e-12 * trace + 1e-30


def _block_principal_pivoting(
    solve_subproblem: Callable[..., tuple[np.ndarray, np.ndarray]], rhs: np.ndarray
) -> np.ndarray:
    """Solve a batch of non-negative least squares problems by block principal pivoting (Kim and Park, 2011).

    For the selected problems, ``solve_subproblem`` returns the optimum over the free variables and the gradient
    of the others. Variables that violate the KKT conditions switch between free and zero, initially all at once
    and then one at a time to prevent cycling.
    """
    n, rank = rhs.shape
    tolerance = 1e-10 * np.abs(rhs).max(axis=1, keepdims=True)
    solution = np.zeros((n, rank))
    unsolved = np.arange(n)
    is_free = np.ones((n, rank), bool)
    for iteration in range(_FULL_EXCHANGES + 10 * rank**2):
        candidate, gradient = solve_subproblem(unsolved, is_free)
        solution[unsolved] = candidate
        violations = np.where(is_free, candidate < 0, gradient < -tolerance[unsolved])
        if iteration >= _FULL_EXCHANGES:
            violations &= np.cumsum(violations, axis=1) == 1
        has_violation = violations.any(axis=1)
        if not has_violation.any():
            break
        unsolved = unsolved[has_violation]
        is_free = (is_free ^ violations)[has_violation]
    return np.maximum(solution, 0)


def _build_block(cells: pa.Table) -> pa.Table:
    """Pack a block's keys and pairs into arrays sorted by key. ``partner`` indexes the other side's sorted keys."""
    cells = cells.sort_by([("idx", "ascending"), ("other", "ascending")])
    keys, starts, sizes = np.unique(cells["idx"], return_index=True, return_counts=True)
    arrays = {name: cells[name].to_numpy() for name in ("other_block", "n", "total")}
    arrays |= {
        "steps": np.diff(keys, prepend=0),
        "sizes": sizes,
        "is_split": cells["is_split"].to_numpy()[starts],
    }
    arrays["partner"] = np.unique(cells["other"], return_inverse=True)[1]
    compressed = {
        name: [_compress_array(arrays[name].astype(dtype))]
        for name, dtype in _BLOCK_ARRAYS.items()
    }
    return pa.table({"block": cells["block"][:1], **compressed})


def _solve_block(
    block: dict[str, np.ndarray], vectors: np.ndarray, setting: Hyperparameters
) -> tuple[np.ndarray, np.ndarray]:
    """Return the factors of a block's keys, and the partial normal equations of keys split across blocks."""
    (rank, reg), sizes, is_split = setting, block["sizes"], block["is_split"]
    starts = sizes.cumsum() - sizes

    def gather_pairs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = starts[keys, None] + np.arange(sizes[keys[0]])
        return (
            vectors[block["partner"][rows]].astype(np.float64),
            block["n"][rows],
            block["total"][rows],
        )

    factors = np.empty((len(sizes), rank), np.float32)
    for size, keys in _group_indices_by_value(sizes):
        for chunk in row_slices(len(keys), rank * (size + rank)):
            problem = (*gather_pairs(keys[chunk]), reg)
            use_dual = size < rank and reg > 0
            factors[keys[chunk]] = (
                solve_few_pairs(*problem)
                if use_dual
                else _solve_normal_equations(_build_normal_equations(*problem))
            )
    return factors, np.array(
        [
            _build_normal_equations(*gather_pairs(key), reg)[0]
            for key in np.argwhere(is_split)
        ]
    )


def _build_normal_equations(
    vectors: np.ndarray, counts: np.ndarray, totals: np.ndarray, reg: float
) -> np.ndarray:
    """Build the normal equations for keys with the same number of pairs. The last column is the right-hand side."""
    rank = vectors.shape[2]
    equations = vectors.transpose(0, 2, 1) @ np.concatenate(
        [vectors * counts[:, :, None], totals[:, :, None]], axis=2
    )
    equations[:, range(rank), range(rank)] += reg * counts.sum(axis=1, keepdims=True)
    return equations


def _solve_normal_equations(equations: np.ndarray) -> np.ndarray:
    return solve_non_negative(equations[:, :, :-1], equations[:, :, -1])


def _encode_messages(
    task: int,
    keys: np.ndarray,
    values: np.ndarray,
    source_block: int | None = None,
    is_result: bool = False,
) -> Iterator[dict]:
    for start in range(0, len(keys), _KEYS_PER_MESSAGE):
        chunk_keys = keys[start : start + _KEYS_PER_MESSAGE]
        chunk = values[start : start + _KEYS_PER_MESSAGE]
        payload = {
            "steps": np.diff(chunk_keys, prepend=0),
            "is_set": np.packbits(chunk != 0),
            "values": chunk[chunk != 0],
        }
        yield {"task": task, "is_result": is_result, "part": source_block} | {
            name: _compress_array(payload[name]) for name in payload
        }


def _decode_messages(messages: pa.Table, rank: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their factors. Partial sums are added in a fixed order so that all tasks agree."""
    message_keys = [
        _decompress_array(deltas.as_py(), np.int64).cumsum()
        for deltas in messages["steps"]
    ]
    keys = np.unique(np.concatenate(message_keys))
    source_blocks = messages["part"].fill_null(-1).to_numpy()

    def decode_values(message_idx: int, dtype: type, *shape: int) -> np.ndarray:
        dense = np.zeros((len(message_keys[message_idx]), *shape), dtype)
        is_nonzero = np.unpackbits(
            _decompress_array(messages["is_set"][message_idx].as_py(), np.uint8),
            count=dense.size,
        )
        dense[is_nonzero.view(bool).reshape(dense.shape)] = _decompress_array(
            messages["values"][message_idx].as_py(), dtype
        )
        return dense

    factors = np.empty((len(keys), rank), np.float32)
    sums = {}
    for message_idx in np.argsort(source_blocks).tolist():
        positions = np.searchsorted(keys, message_keys[message_idx])
        if source_blocks[message_idx] < 0:
            factors[positions] = decode_values(message_idx, np.float32, rank)
        else:
            for position, partial_sum in zip(
                positions, decode_values(message_idx, np.float64, rank, rank + 1)
            ):
                sums[position] = sums.get(position, 0) + partial_sum
    if sums:
        factors[list(sums)] = _solve_normal_equations(np.array(list(sums.values())))
    return keys, factors


def _group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct value with the indices where it occurs, in ascending order."""
    order = np.argsort(values, kind="stable")
    unique_values, starts = np.unique(values[order], return_index=True)
    return zip(unique_values.tolist(), np.split(order, starts[1:]))


def _compress_array(values: np.ndarray) -> bytes:
    """Compress an array losslessly, splitting it into byte planes because bytes at the same offset tend to be similar."""
    planes = values.ravel().view(np.uint8).reshape(-1, values.itemsize).T
    return b"".join(
        pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in planes
    )


def _decompress_array(compressed: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(
        pa.input_stream(pa.py_buffer(compressed), "zstd").read(), np.uint8
    )
    return (
        np.stack(planes.reshape(np.dtype(dtype).itemsize, -1), axis=1)
        .ravel()
        .view(dtype)
    )

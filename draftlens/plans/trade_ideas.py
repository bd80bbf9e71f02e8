"""Trades that would strengthen both managers."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.operators.lineup import LINEUP_QUOTAS, LINEUP_SIZE
from draftlens.operators.series import latest_per_key
from draftlens.plans.players import players_annotated
from draftlens.plans.squads import entries
from draftlens.sources.tables import LeagueData

_FORMATIONS = [
    counts for counts in product(*(range(low, high + 1) for low, high in LINEUP_QUOTAS.values())) if sum(counts) == LINEUP_SIZE
]
_RESULT = "league_id long, entry_a long, entry_b long, gain_a long, gain_b long, gives_a array<long>, gives_b array<long>"
_COLUMNS = [column.split()[0] for column in _RESULT.split(", ")]
#: About a megabyte for each intermediate result.
_PAIRS_AT_ONCE = 64


def _best_sums(forms: np.ndarray) -> np.ndarray:
    """The summed form of the best 0, 1, 2, ... players along the last axis."""
    sums = np.cumsum(-np.sort(-forms, axis=-1), axis=-1)
    return np.concatenate([np.zeros((*forms.shape[:-1], 1), forms.dtype), sums], axis=-1)


def _swapped(own: np.ndarray, new: np.ndarray, out: np.ndarray, into: np.ndarray) -> np.ndarray:
    """Best sums by squad, row of ``out`` and row of ``into``, once these players of ``new`` have replaced those of ``own``."""
    after = np.repeat(np.repeat(own[:, None, None], len(out), axis=1), len(into), axis=2)
    at = np.arange(len(out))[:, None, None], np.arange(len(into))[None, :, None], out[:, None]
    after[:, *at] = new[:, into][:, None]
    return _best_sums(after)


class _Side:
    """Squads of the same positions, with the players that may be traded."""

    def __init__(self, positions: np.ndarray, free: np.ndarray, forms: np.ndarray):
        self.players = {kind: np.flatnonzero(positions == kind) for kind in np.unique(positions).tolist()}
        self.free = {kind: np.flatnonzero(free[players]) for kind, players in self.players.items()}
        self.forms = {kind: forms[:, players] for kind, players in self.players.items()}
        self.sums = {kind: _best_sums(own) for kind, own in self.forms.items()}
        size = lambda kind: len(self.players.get(kind, ()))
        self.formations = [counts for counts in _FORMATIONS if all(n <= size(kind) for kind, n in enumerate(counts))]

    def values(self, changed: dict[int, np.ndarray]) -> np.ndarray:
        """The best eleven's summed form, with other best sums for the positions in ``changed``."""
        best = None
        for counts in self.formations:
            rest = sum(self.sums[kind][:, n] for kind, n in enumerate(counts) if kind not in changed)
            value = np.reshape(rest, (-1, 1, 1, 1, 1))
            for kind, sums in changed.items():
                value = value + (sums[..., counts[kind]] if kind < len(counts) else 0)
            best = value if best is None else np.maximum(best, value, out=best)
        return best


def best_trades(a: _Side, b: _Side) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Both gains and both pairs of players of the two-for-two trade that helps the less helped squad most, by pair of squads.

    A trade keeps the number of players of each position, so a player takes the
    place of one with the same. It changes one or two positions, and the best sums
    of each changed position are worked out once for all trades. Gains are 0 without a trade.
    """
    sides, n = (a, b), len(next(iter(a.forms.values())))
    now = [side.values({}).reshape(n, 1) for side in sides]
    gains, gives = [np.zeros((2, n, 1), np.int64)], [np.zeros((2, 1, 2), np.int64)]
    shared = sorted(a.free.keys() & b.free.keys())

    def swaps(kind: int, count: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Who is given by each side, and each side's best sums by what ``a`` and what ``b`` gives."""
        out = [np.array(list(combinations(side.free[kind].tolist(), count)), np.int64).reshape(-1, count) for side in sides]
        sums = _swapped(a.forms[kind], b.forms[kind], *out), _swapped(b.forms[kind], a.forms[kind], *reversed(out)).swapaxes(1, 2)
        return [side.players[kind][given] for side, given in zip(sides, out)], sums

    def add(given: list[np.ndarray], changed: list[dict[int, np.ndarray]]) -> None:
        if len(given[0]):
            gains.append(np.stack([side.values(sums).reshape(n, -1) - was for side, sums, was in zip(sides, changed, now)]))
            gives.append(np.stack(given))

    single = {kind: swaps(kind, 1) for kind in shared}
    for kind in shared:
        out, sums = swaps(kind, 2)
        given = [np.repeat(out[0], len(out[1]), axis=0), np.tile(out[1], (len(out[0]), 1))]
        add(given, [{kind: x[:, :, :, None, None]} for x in sums])
    for one, other in combinations(shared, 2):
        (out, sums), (out_2, sums_2) = single[one], single[other]
        at = np.indices([len(x) for x in (*out, *out_2)]).reshape(4, -1)
        given = [np.concatenate([out[side][at[side]], out_2[side][at[2 + side]]], axis=1) for side in (0, 1)]
        add(given, [{one: x[:, :, :, None, None], other: y[:, None, None]} for x, y in zip(sums, sums_2)])

    gains, gives = np.concatenate(gains, axis=2), np.concatenate(gives, axis=1)
    least, most = gains.min(axis=0), gains.max(axis=0)
    best = least == least.max(axis=1, keepdims=True)
    for then in (most, gains[0]):
        then = np.where(best, then, np.iinfo(np.int64).min)
        best &= then == then.max(axis=1, keepdims=True)
    best = best.argmax(axis=1)
    return *gains[:, np.arange(n), best], *gives[:, best]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best trade of each pair of squads, worked out together for pairs of the same positions."""
    for batch in batches:
        squads = [batch.column(f"squad_{x}") for x in "ab"]
        players = pa.concat_arrays([squad.flatten() for squad in squads])
        elements, forms = (players.field(name).to_numpy() for name in ("element", "form"))
        names = [*LINEUP_QUOTAS, *sorted(set(players.field("position").unique().to_pylist()) - LINEUP_QUOTAS.keys())]
        positions = pc.index_in(players.field("position"), pa.array(names)).to_numpy()
        sizes = np.concatenate([pc.list_value_length(squad).to_numpy() for squad in squads])
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        # A player in both squads of a pair can't be traded between them.
        codes = np.unique(elements, return_inverse=True)[1] + len(elements) * np.repeat(np.arange(len(sizes)) % len(batch), sizes)
        half = bounds[len(batch)]
        free = ~np.concatenate([np.isin(codes[:half], codes[half:]), np.isin(codes[half:], codes[:half])])

        alike: dict[tuple, list[int]] = {}
        for pair in range(len(batch)):
            spans = [slice(bounds[i], bounds[i + 1]) for i in (pair, len(batch) + pair)]
            alike.setdefault(tuple(x[span].tobytes() for span in spans for x in (positions, free)), []).append(pair)
        rows = []
        for pairs in alike.values():
            for at in range(0, len(pairs), _PAIRS_AT_ONCE):
                some = np.array(pairs[at : at + _PAIRS_AT_ONCE])
                places = [bounds[first + some][:, None] + np.arange(sizes[first + some[0]]) for first in (0, len(batch))]
                sides = [_Side(positions[place[0]], free[place[0]], forms[place]) for place in places]
                if all(side.formations for side in sides):
                    gain_a, gain_b, *gives = best_trades(*sides)
                    given = [np.sort(np.take_along_axis(elements[place], give, axis=1), axis=1) for place, give in zip(places, gives)]
                    kept = np.minimum(gain_a, gain_b) > 0
                    rows.append([some[kept], gain_a[kept], gain_b[kept], *(x[kept] for x in given)])
        if rows:
            pair, gain_a, gain_b, *given = (np.concatenate(x) for x in zip(*rows))
            keys = batch.select(["league_id", "entry_a", "entry_b"]).take(pa.array(pair))
            lists = [pa.ListArray.from_arrays(np.arange(0, 2 * len(pair) + 1, 2, dtype=np.int32), pa.array(x.ravel())) for x in given]
            yield pa.RecordBatch.from_arrays([*keys.columns, pa.array(gain_a), pa.array(gain_b), *lists], names=_COLUMNS)


def recent_squads(data: LeagueData, gameweeks: int) -> DataFrame:
    """Each league entry's latest squad with its players' positions and points in the last ``gameweeks``."""
    last = data.gw_squads.select(F.max("event")).scalar()
    squads = latest_per_key(data.gw_squads.where(F.col("event") == last), ["manager"], "fetched_at", ["picks"])
    picks = squads.select(F.col("manager").alias("entry"), F.explode(F.array_distinct("picks.element")).alias("element"))
    form = (
        data.player_history.where((F.col("event") <= last) & (F.col("event") > last - gameweeks))
        .groupBy("element")
        .agg(F.sum("total_points").alias("form"))
    )
    positions = players_annotated(data).where("position is not null").select(F.col("id").alias("element"), "position")
    player = F.struct("position", "element", F.coalesce("form", F.lit(0)).cast("long").alias("form"))
    known = picks.join(positions, "element").join(form, "element", "left").groupBy("entry").agg(F.array_sort(F.collect_list(player)).alias("squad"))
    return known.join(entries(data), "entry").select("league_id", "entry", "squad")


def trade_suggestions(data: LeagueData, gameweeks: int = 5) -> DataFrame:
    """For every two managers of a league, the two-for-two trade that strengthens both line-ups most on recent form.

    Pairs of managers without such a trade have no row. Squads meet by league,
    and pairs are dealt out one by one, so that one large league is spread over
    all tasks.
    """
    squads = recent_squads(data, gameweeks)
    one, other = (squads.select("league_id", F.col("entry").alias(f"entry_{x}"), F.col("squad").alias(f"squad_{x}")) for x in "ab")
    pairs = one.join(other, "league_id").where("entry_a < entry_b")
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pairs.repartition(tasks, "entry_a", "entry_b").mapInArrow(_search, _RESULT)


def run_trade_suggestions(spark: SparkSession, root: str) -> DataFrame:
    return trade_suggestions(LeagueData.read(spark, root))

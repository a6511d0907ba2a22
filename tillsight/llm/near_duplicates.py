"""Documents that share most of their word shingles, found with PartEnum signatures.

Two documents link when the Jaccard similarity of their shingle sets reaches the
threshold. Equal sets are one class from the start. Sizes are cut into bands; in
a band, similar sets differ in at most k shingles. Shingles are dealt into parts
by hash, few enough differences for some part to have at most one, and each part
into three thirds: two of them then agree. Every pair of thirds gives a
signature, so similar sets always share one. Only pairs that share a signature
are compared, on their whole sets.

Two thirds without any shingle would gather unrelated documents, so they give no
signature. There are spare parts to make up for them, and a set that has more
such parts than there are spares keeps all its signatures, so no link is lost.

Defined results: no text or no word gives an empty set, linked with nothing; a
text shorter than a shingle is one shingle; repeated rows are copies; rows
without a doc_id are never the smallest of their class unless all are.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.texts import U64, UNTIL_SPACE, Texts, bit_filter, in_filter, mix, per_text, run_hash, settled
from tillsight.session import checkpoint_root

_SALTS = [U64(0xA0761D6478BD642F), U64(0xE7037ED1A0B428DB)]


class Once:
    """Tells which set ids a task sees for the first time, so that copies of a text are sent on once.

    It forgets all when it holds a million; a set may then be sent again, which changes no result.
    """

    def __init__(self):
        self.seen: set[int] = set()

    def new(self, ids: np.ndarray) -> np.ndarray:
        if len(self.seen) > 1_000_000:
            self.seen.clear()
        out = np.zeros(len(ids), dtype=bool)
        for i, x in enumerate(ids.tolist()):
            if x not in self.seen:
                self.seen.add(x)
                out[i] = True
        return out


@dataclass(frozen=True)
class Similarity:
    """Shingles of ``words`` words; similar from ``percent`` in 100 on."""

    words: int = 5
    percent: int = 80

    def bands(self, largest: int) -> np.ndarray:
        """Smallest sizes of the bands, up to two above ``largest``; the same ones whatever the largest is."""
        low = [1, 100 // self.percent + 1]
        while low[-2] <= largest:
            low.append(low[-1] * 100 // self.percent + 1)
        return np.array(low)

    def differences(self, size: np.ndarray) -> np.ndarray:
        """Most shingles in which similar sets of at most this size differ."""
        return 2 * size * (100 - self.percent) // (100 + self.percent)

    def parts(self, k: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Parts for k differences, and how many of them are spare."""
        least = k // 2 + 1
        # Shingles in two thirds of a part, for a set of middling size in its band.
        mean = (100 + self.percent) / (100 - self.percent) * 2 / 3 * (self.percent / 100) ** 1.5
        spare = 1 + np.ceil(least * min(0.5, 12 * np.exp(-mean))).astype(np.int64)
        return least + spare, spare


def shingle_sets(texts: Texts, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text: their texts, ascending, and their hashes, ascending in each."""
    words = texts.words(UNTIL_SPACE)
    hashes = words.hashes()
    all_, at = words.shingles(hashes, k)
    owner = words.text[at]
    short = np.flatnonzero((words.count > 0) & (words.count < k))
    if len(short):
        whole = [run_hash(hashes, words.first[i : i + 1], int(words.count[i])) for i in short]
        all_, owner = np.concatenate([all_, *whole]), np.concatenate([owner, short])
    order = np.lexsort((all_, owner))
    all_, owner = all_[order], owner[order]
    new = np.ones(len(all_), dtype=bool)
    new[1:] = (all_[1:] != all_[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], all_[new]


def _sums(index: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums of 64-bit values by index, modulo 2^64; doubles hold each 22-bit share exactly."""
    out = np.zeros(n, dtype=U64)
    for shift in (0, 22, 44):
        share = ((values >> U64(shift)) & U64((1 << 22) - 1)).astype(np.float64)
        out += np.bincount(index, weights=share, minlength=n).astype(U64) << U64(shift)
    return out


def set_ids(owner: np.ndarray, shingles: np.ndarray, n: int) -> np.ndarray:
    """One hash for each text's whole set; 0 for an empty one."""
    total = _sums(owner, mix(shingles + _SALTS[0]), n)
    size = np.bincount(owner, minlength=n).astype(U64)
    return np.where(size > 0, mix(total + size), U64(0))


#: Signatures are compared in so many turns. Each shuffles its share of them, which is deleted before the next.
TURNS = 3


def signatures(owner: np.ndarray, shingles: np.ndarray, n: int, like: Similarity, turn: int = 0, turns: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """PartEnum signatures of the sets: the text of each and its hash. Each of the ``turns`` has the parts that fall to it."""
    size = np.bincount(owner, minlength=n)
    if not size.any():
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=U64)
    low = like.bands(int(size.max()))
    own = np.searchsorted(low, size, side="right") - 1
    place, value = mix(shingles + _SALTS[1]) >> U64(32), mix(shingles)
    who, what = [], []
    for up in (0, 1):
        band = own + up
        k = like.differences(low[band + 1] - 1)
        used = (size > 0) & (k > 0)
        if up:  # only sets that a similar one in the next band can be larger than
            used &= size * 100 // like.percent >= low[band]
        parts, spare = like.parts(k)
        parts = np.where(used, parts, 0)
        first = np.concatenate([[0], np.cumsum(parts)])
        mine = used[owner]
        o = owner[mine]
        third = (place[mine] * (3 * parts[o]).astype(U64)) >> U64(32)
        cell = 3 * first[o] + third.astype(np.int64)
        cells = 3 * int(first[-1])
        count = np.bincount(cell, minlength=cells).reshape(-1, 3)
        text = np.repeat(np.arange(n), parts)
        part = np.arange(int(first[-1])) - first[text]
        # Equal bands and parts have the same turn, so sets meet in one as they would in all.
        due = (band[text] + part) % turns == turn
        now = due[cell // 3]
        total = _sums(cell[now], value[mine][now], cells).reshape(-1, 3)
        empty = np.stack([count[:, a] + count[:, b] == 0 for a, b in ((0, 1), (0, 2), (1, 2))], axis=1)
        all_kept = np.bincount(text, weights=empty.any(axis=1), minlength=n) > spare
        label = mix((band[text].astype(U64) << U64(32)) + part.astype(U64) * U64(4))
        for j, (a, b) in enumerate(((0, 1), (0, 2), (1, 2))):
            keep = due & (~empty[:, j] | all_kept[text])
            who.append(text[keep])
            what.append(mix(mix(total[keep, a] + label[keep]) + total[keep, b] + U64(j)))
    return np.concatenate(who), np.concatenate(what)


#: 64-bit words of a set's sketch.
SKETCH = 16


def sketches(owner: np.ndarray, shingles: np.ndarray, n: int) -> pa.Array:
    """For each set one parity bit for each of 1,024 groups of shingles.

    Two sets differ in at least as many shingles as their sketches in bits.
    """
    bits = np.zeros(n * SKETCH, dtype=U64)
    place = mix(shingles + _SALTS[0]) >> U64(54)
    np.bitwise_xor.at(bits, owner * SKETCH + (place >> U64(6)).astype(np.int64), U64(1) << (place & U64(63)))
    return pa.ListArray.from_arrays(pa.array(np.arange(0, (n + 1) * SKETCH, SKETCH, dtype=np.int32)), pa.array(bits.view(np.int64)))


def _lists(owner: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    order = np.argsort(owner, kind="stable")
    ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values[order].view(np.int64)))


def _may_link(like: Similarity) -> str:
    """A condition on sizes and sketches that all links (a, b) meet, and few other pairs."""
    bits = " + ".join(f"bit_count(a_sketch[{i}] ^ b_sketch[{i}])" for i in range(SKETCH))
    sizes = f"100 * least(a_size, b_size) >= {like.percent} * greatest(a_size, b_size)"
    return f"{sizes} and {100 + like.percent} * ({bits}) <= {100 - like.percent} * (a_size + b_size)"


def _compare(percent: int):
    """Keeps the pairs whose sets, as sorted hashes, are similar."""

    def run(batches):
        for batch in batches:
            mine, other = batch.column(2), batch.column(3)
            keep = []
            for i in range(len(batch)):
                a, b = (np.frombuffer(x[i].as_buffer(), dtype=U64) for x in (mine, other))
                both = len(a) + len(b) - len(np.union1d(a, b))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, type=pa.bool_()))

    return run


def _links(documents: DataFrame, pairs: DataFrame, like: Similarity) -> DataFrame:
    """Those of the pairs (a, b) of set ids that are similar, compared on their whole sets."""
    wanted = bit_filter(documents.sparkSession, pairs.select(F.explode(F.array("a", "b")).alias("id")))

    def make():
        table, once = wanted.value, Once()

        def work(texts: Texts) -> dict:
            owner, shingles = shingle_sets(texts, like.words)
            ids = set_ids(owner, shingles, len(texts))
            sent = in_filter(table, ids) & (ids != 0) & once.new(ids)
            ends = np.cumsum(np.bincount(owner, minlength=len(texts)))
            starts = np.concatenate([[0], ends[:-1]])
            return {"id": ids.view(np.int64), "members": pa.array([shingles[i:j].tobytes() if s else None for s, i, j in zip(sent, starts, ends)], type=pa.binary())}

        return work

    sets = per_text(documents, [], "id bigint, members binary", make).where("members is not null").groupBy("id").agg(F.first("members").alias("members"))
    left = pairs.join(sets.select(F.col("id").alias("a"), F.col("members").alias("a_members")), "a")
    both = left.join(sets.select(F.col("id").alias("b"), F.col("members").alias("b_members")), "b").select("a", "b", "a_members", "b_members")
    return both.mapInArrow(_compare(like.percent), "a bigint, b bigint")


def components(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """The least ``rank`` that each ``id`` reaches over links (a, b), as ``component``.

    Each round every vertex takes the least component of its neighbours and of
    its component's own vertex, so the rounds grow with the logarithm of the
    longest path. Each round is checkpointed.
    """
    edges = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    ends = edges.select(F.col("a").alias("id")).distinct()
    state = vertices.select("id", "rank").join(ends, "id").select("id", "rank", F.col("rank").alias("component")).checkpoint()
    while True:
        near = edges.join(state.select(F.col("id").alias("b"), "component"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        lower = state.join(near, "id").select("id", "rank", "component", F.least("component", "near").alias("next"))
        # What one member of a component has found holds for all of them.
        hooked = lower.groupBy("component").agg(F.min("next").alias("hook"))
        jumped = hooked.select(F.col("component").alias("hook"), F.col("hook").alias("jump"))
        hooked = hooked.join(jumped, "hook", "left").select("component", F.least("hook", F.coalesce("jump", "hook")).alias("hook"))
        after = lower.join(hooked, "component").select("id", "rank", F.least("next", "hook").alias("component"), (F.least("next", "hook") < F.col("component")).alias("moved")).checkpoint()
        if after.where("moved").isEmpty():
            return after.select("id", "component")
        state = after.select("id", "rank", "component")


def near_duplicates(documents: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """One row per row of ``documents``: doc_id, n_shingles, component_id.

    ``component_id`` is the smallest doc_id reachable over links, its own included.
    """
    checkpoint_root(documents.sparkSession)

    def sizes():
        def work(texts: Texts) -> dict:
            owner, shingles = shingle_sets(texts, like.words)
            return {"n_shingles": np.bincount(owner, minlength=len(texts)), "id": set_ids(owner, shingles, len(texts)).view(np.int64), "sketch": sketches(owner, shingles, len(texts))}

        return work

    def signed(turn: int):
        def make():
            once = Once()

            def work(texts: Texts) -> dict:
                owner, shingles = shingle_sets(texts, like.words)
                ids = set_ids(owner, shingles, len(texts))
                new = once.new(ids)[owner]
                who, what = signatures(owner[new], shingles[new], len(texts), like, turn, TURNS)
                return {"id": ids.view(np.int64), "signatures": _lists(who, what, len(texts))}

            return work

        return make

    rows = per_text(documents, ["doc_id"], "n_shingles bigint, id bigint, sketch array<bigint>", sizes).checkpoint()
    vertices = rows.where("id != 0").groupBy("id").agg(F.min("doc_id").alias("rank"), F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch"))

    per_signature = Window.partitionBy("signature")
    shared = reduce(DataFrame.unionByName, [
        settled(
            per_text(documents, [], "id bigint, signatures array<bigint>", signed(turn))
            .select(F.explode("signatures").alias("signature"), "id")
            .select("signature", "id", F.min("id").over(per_signature).alias("lead"), F.max("id").over(per_signature).alias("last"))
            .where("lead != last").drop("last")
        )
        for turn in range(TURNS)
    ])
    # First each set with the leading one of its signature: large groups of near copies become one component.
    may_link = _may_link(like)
    led = shared.where("id != lead").select(F.col("lead").alias("a"), F.col("id").alias("b")).distinct()
    a, b = (vertices.select(F.col("id").alias(x), F.col("size").alias(f"{x}_size"), F.col("sketch").alias(f"{x}_sketch")) for x in "ab")
    pairs = settled(led.join(a, "a").join(b, "b").where(may_link).select("a", "b"))
    links = settled(_links(documents, pairs, like))
    found = components(vertices, links)

    # Then what is left: pairs with a common signature that are still in different components.
    group = F.coalesce("component", "rank")
    apart = (
        shared.where("id != lead").distinct().join(vertices, "id").join(found, "id", "left").select("signature", "id", "size", "sketch", group.alias("group"))
        .select("*", F.min("group").over(per_signature).alias("low"), F.max("group").over(per_signature).alias("high"))
        .where("low != high").select("signature", "id", "size", "sketch", "group")
    )
    a, b = (apart.select("signature", F.col("id").alias(x), F.col("size").alias(f"{x}_size"), F.col("sketch").alias(f"{x}_sketch"), F.col("group").alias(f"{x}_group")) for x in "ab")
    rest = a.join(b, "signature").where(f"a < b and a_group != b_group and {may_link}").select("a", "b").distinct().join(pairs, ["a", "b"], "left_anti").checkpoint()
    if not rest.isEmpty():
        found = components(vertices, links.union(_links(documents, rest, like)))

    known = vertices.join(found, "id", "left").select("id", F.coalesce("component", "rank").alias("component"))
    return rows.join(known, "id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))

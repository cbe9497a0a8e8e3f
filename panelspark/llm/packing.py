"""Best-fit packing of documents into training sequences, planned on the length
histogram instead of on the documents.

Pieces of equal length are interchangeable, so the plan places counts: the
histogram has at most one row per possible length, however many documents there
are. Documents then take the planned slots by their rank within their length.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.batches import flat_map
from panelspark.llm.bpe import encoder
from panelspark.session import materialize

SLOT_SCHEMA = ("slot_length long, first_rank long, last_rank long, per_sequence long, "
               "first_sequence long, first_offset long")
#: Pieces that one task ranks at most, about.
PIECES_PER_PART = 250_000


def plan_slots(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts.

    Sequences with equal room form runs. Pieces go, longest first, into the
    fullest sequences that still hold them, as many to each as fit; new
    sequences are opened when none does. Returns one row per run used: length,
    first and last rank placed, pieces per sequence, first sequence, first offset.
    """
    runs: dict[int, list[tuple[int, int]]] = {}  # room -> (first sequence, sequences)
    rooms: list[int] = []
    slots, opened = [], 0

    def keep(room: int, first: int, n: int) -> None:
        if n and room:
            if room not in runs:
                runs[room] = []
                insort(rooms, room)
            runs[room].append((first, n))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, n = runs[room].pop()
                if not runs[room]:
                    del runs[room], rooms[at]
            else:
                room, first = capacity, opened
                n = -(-left // (capacity // length))
                opened += n
            each = room // length
            placed = min(left, n * each)
            slots.append((length, rank, rank + placed - 1, each, first, capacity - room))
            full, rest = divmod(placed, each)
            keep(room - each * length, first, full)
            keep(room - rest * length, first + full, 1 if rest else 0)
            keep(room, first + full + bool(rest), n - full - bool(rest))
            rank, left = rank + placed, left - placed
    return slots


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """Encode every text, end it with ``end_id``, and cut what is longer than a
    sequence: one row per piece with its ids, four bytes each, lowest first."""
    closing = end_id.to_bytes(4, "little")

    def run(doc_id, text):
        ids = encoder(vocabulary).encode_bytes(text) + closing
        for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
            part = ids[at: at + 4 * capacity]
            yield doc_id, piece, at // 4, len(part) // 4, part

    return flat_map(docs, ["doc_id", "text"],
                    "doc_id long, piece int, start long, length long, ids binary", run)


def pack(docs: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids, sequence_id and
    offset. ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    integers; joined in order of offset, they make up the sequence. A document
    longer than a sequence is cut into pieces of ``capacity`` tokens and a last,
    shorter one; no other document is cut.
    A NULL or empty text is its end token alone, repeated rows are packed each
    on their own, an empty table gives no rows, and other columns are ignored.
    """
    spark = docs.sparkSession
    pieces = materialize(token_pieces(docs, vocabulary, capacity, end_id)
                         .withColumn("locator", F.monotonically_increasing_id()))
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    slots = spark.createDataFrame(plan_slots(histogram, capacity), SLOT_SCHEMA)

    # A length may hold most pieces, so ranks are counted in parts and shifted.
    # The ids stay behind and join their places at the end.
    parts = max(16, sum(histogram.values()) // PIECES_PER_PART)
    dealt = pieces.select("locator", "doc_id", "piece", "length",
                          F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)).alias("part"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (dealt.groupBy("length", "part").count()
              .select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift")))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "locator")
    ranked = (dealt.withColumn("nth", F.row_number().over(within) - 1)
              .join(shifts, ["length", "part"])
              .withColumn("rank", F.col("nth") + F.col("shift")))
    nth = F.col("rank") - F.col("first_rank")
    places = (ranked.join(slots, (F.col("length") == F.col("slot_length"))
                          & F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
              .select("locator", (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
                      (F.col("first_offset") + nth % F.col("per_sequence") * F.col("length")).alias("offset")))
    return pieces.join(places, "locator").select("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")

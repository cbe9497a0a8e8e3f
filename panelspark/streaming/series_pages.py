"""The pages of one series, held by a stream until all of them are good."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from panelspark.sources.pages import with_announced

OUTPUT = "series string, page long, status int, body string, micros long"


def whole_series(page_stream: DataFrame) -> DataFrame:
    """The pages of a stream, each series held back until it is complete."""
    pages = with_announced(page_stream).withColumn("micros", F.unix_micros("fetched_at"))
    return pages.groupBy("series").transformWithState(
        statefulProcessor=SeriesPages(), outputStructType=OUTPUT, outputMode="Append", timeMode="None",
    ).select("series", "page", "status", "body", F.timestamp_micros("micros").alias("fetched_at"))


class SeriesPages(StatefulProcessor):
    """Per series the newest answer to each page request.

    Input rows are pages with the number of pages that they announce, NULL for a bad
    page. A series is complete when every page that
    its newest good page announces is there and good; its pages are then returned once
    and leave the state. One bad page so holds back its whole series, until that page
    is fetched again and good. Bad pages keep no body.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        # Few numbers per page, read at each batch; bodies are only read at the end.
        self.answers = handle.getMapState("answers", "page long", "micros long, announced long")
        self.bodies = handle.getMapState("bodies", "page long", "status int, body string")

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        for row in rows:
            page = (row["page"],)
            held = self.answers.getValue(page) if self.answers.containsKey(page) else None
            good = row["announced"] is not None
            # Of answers at the same moment, a good one counts.
            if held is not None and (row["micros"], good) < (held[0], held[1] is not None):
                continue
            self.answers.updateValue(page, (row["micros"], row["announced"]))
            if good:
                self.bodies.updateValue(page, (row["status"], row["body"]))
            elif self.bodies.containsKey(page):
                self.bodies.removeKey(page)
        answers = {page[0]: tuple(answer) for page, answer in self.answers.iterator()}
        good = {page: micros for page, (micros, announced) in answers.items() if announced is not None}
        if not good:
            return
        last = answers[max(good, key=lambda page: (good[page], page))][1]
        if last > len(good) or any(page not in good for page in range(1, last + 1)):
            return
        for page in range(1, max(last, 1) + 1):
            status, body = self.bodies.getValue((page,))
            yield Row(series=key[0], page=page, status=status, body=body, micros=good[page])
        self.answers.clear()
        self.bodies.clear()

    def close(self) -> None:
        pass

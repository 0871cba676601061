"""Tables too large for one broadcast, shared block by block."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark import Broadcast
from pyspark.sql import DataFrame

#: Bytes of one block.
BLOCK_BYTES = 12 << 20


class Blocks:
    """Broadcast blocks of a table of packed rows, each of bounded size."""

    def __init__(self, table: DataFrame, names: list[str]):
        self.blocks: list[Broadcast] = []
        held: list[tuple] = []
        for row in table.select("part", *names).orderBy("part").toLocalIterator():
            if held and sum(len(x) for r in held for x in r[1:]) + sum(map(len, row[1:])) > BLOCK_BYTES:
                self._share(table, held)
                held = []
            held.append(tuple(row))
        if held:
            self._share(table, held)

    def _share(self, table: DataFrame, held: list[tuple]) -> None:
        self.blocks.append(table.sparkSession.sparkContext.broadcast(held))

    def __iter__(self) -> Iterator[list[tuple]]:
        """Each block in turn; a worker forgets a block before it loads the next."""
        for block in self.blocks:
            yield block.value
            vars(block).pop("_value", None)

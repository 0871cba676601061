"""Key-value cache writer for latest-value entries.

Entries are (key, value, ttl_seconds) rows, built from one row per symbol,
so the writer handles a bounded number of keys. Each task opens one client
from an injected factory and sends its entries in pipelined groups; setting
an entry again overwrites it, so rewriting leaves the cache unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


class RedisClientFactory:
    """Creates a Redis client on the executor; needs the ``redis`` package there."""

    def __init__(self, host: str = "localhost", port: int = 6379, password: str | None = None, db: int = 0):
        self.host = host
        self.port = port
        self.password = password
        self.db = db

    def __call__(self):
        import redis

        return redis.Redis(host=self.host, port=self.port, password=self.password or None, db=self.db)


def write_cache(entries: DataFrame, client_factory: Callable[[], object], group_size: int = 500) -> None:
    """Set every entry with its expiry; the client needs ``pipeline()`` or ``set(key, value, ex=)``."""

    def send(rows):
        client = client_factory()
        pipe = client.pipeline() if hasattr(client, "pipeline") else None
        pending = 0
        for row in rows:
            target = pipe if pipe is not None else client
            target.set(row["key"], row["value"], ex=int(row["ttl_seconds"]))
            pending += 1
            if pipe is not None and pending >= group_size:
                pipe.execute()
                pending = 0
        if pipe is not None and pending:
            pipe.execute()
        close = getattr(client, "close", None)
        if close is not None:
            close()

    entries.select("key", "value", "ttl_seconds").foreachPartition(send)

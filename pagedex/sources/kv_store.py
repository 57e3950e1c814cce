"""Publishing an index into a key-value store of one id set per term.

Each partition opens one client, sends set-adds in batches, and closes the
client. A set-add is idempotent, so a retried task or a repeated load leaves
the store unchanged, and loads commute: the final store is the same in any
order. Ids are sent as decimal strings.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import islice
from typing import Any, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class SetClient(Protocol):
    """The part of a key-value client this sink uses."""

    def add_members(self, batch: list[tuple[str, list[str]]]) -> None: ...

    def remove_members(self, batch: list[tuple[str, list[str]]]) -> None: ...

    def close(self) -> None: ...


def publish_sets(index: DataFrame, client_factory: Callable[[], SetClient], batch_size: int = 500) -> None:
    """Add each row's ``ids`` to the store set named by its ``term``.

    ``client_factory`` is called once per partition on the executors and must
    be picklable. Rows are sent in batches of ``batch_size`` terms.
    """
    changes = index.select("term", F.col("ids").alias("add_ids"), F.array().cast("array<bigint>").alias("remove_ids"))
    apply_changes(changes, client_factory, batch_size)


def apply_changes(changes: DataFrame, client_factory: Callable[[], SetClient], batch_size: int = 500) -> None:
    """Add each row's ``add_ids`` to the store set named by its ``term`` and take ``remove_ids`` out of it.

    Applying the same changes again leaves the store as it is.
    """

    def load(rows) -> None:
        client = client_factory()
        try:
            while batch := list(islice(rows, batch_size)):
                added, removed = ([(row["term"], [str(i) for i in row[column]]) for row in batch if row[column]] for column in ("add_ids", "remove_ids"))
                if added:
                    client.add_members(added)
                if removed:
                    client.remove_members(removed)
        finally:
            client.close()

    changes.select("term", "add_ids", "remove_ids").foreachPartition(load)


class RedisSetClient:
    """Set-add client for a Redis server, used through :func:`redis_factory`."""

    def __init__(self, host: str, port: int = 6379, **kwargs: Any) -> None:
        import redis  # imported on the executor; only needed for this store

        self._r = redis.Redis(host=host, port=port, **kwargs)

    def add_members(self, batch: list[tuple[str, list[str]]]) -> None:
        pipe = self._r.pipeline(transaction=False)
        for key, members in batch:
            if members:
                pipe.sadd(key, *members)
        pipe.execute()

    def remove_members(self, batch: list[tuple[str, list[str]]]) -> None:
        pipe = self._r.pipeline(transaction=False)
        for key, members in batch:
            pipe.srem(key, *members)
        pipe.execute()

    def close(self) -> None:
        self._r.close()


def redis_factory(host: str, port: int = 6379, **kwargs: Any) -> Callable[[], SetClient]:
    """A picklable factory of :class:`RedisSetClient` for :func:`publish_sets`."""

    def make() -> SetClient:
        return RedisSetClient(host, port, **kwargs)

    return make

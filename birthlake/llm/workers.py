"""State and caches that Python workers reuse across tasks."""

from collections.abc import Callable
from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

Helper = TypeVar("Helper")


class WorkerBroadcast(Generic[Helper]):
    """Broadcasts a fixed-size helper, such as a tokenizer. Each worker's copy keeps its caches across tasks.

    A plain broadcast would require this package on the executors, so the helper is first pickled by value.
    """

    def __init__(self, spark: SparkSession, helper: Helper):
        self._slot = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(helper)}
        )

    def get(self) -> Helper:
        state = self._slot.value
        if "helper" not in state:
            state["helper"] = cloudpickle.loads(state["pickled"])
        return state["helper"]


class WordCache:
    """A bounded cache of per-word results from `compute`, which takes a list of words. Only short words are cached."""

    LONGEST_WORD = 48

    def __init__(self, compute: Callable[[list[str]], list], capacity: int = 450_000):
        self._compute = compute
        self._capacity = capacity
        self._known = {}

    def look_up(self, distinct_words: list[str]) -> list:
        cache = self._known
        results = list(map(cache.get, distinct_words))
        missing_indices = [
            index for index, result in enumerate(results) if result is None
        ]
        missing_words = [distinct_words[index] for index in missing_indices]
        for index, word, result in zip(
            missing_indices, missing_words, self._compute(missing_words), strict=True
        ):
            results[index] = result
            if len(word) <= self.LONGEST_WORD:
                cache[word] = result
        if len(cache) > self._capacity:
            # Evict in LIFO order: frequent words appear early, so the newest entries are least likely to be reused.
            for _ in range(len(cache) - self._capacity * 3 // 4):
                cache.popitem()
        return results

"""Base class for transformers that are fitted on one DataFrame and applied to others."""

from abc import ABC, abstractmethod
from dataclasses import asdict, dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import DataFrame


class Fitted(ABC):
    """A fitted transformer, implemented as a dataclass holding a few statistics per column.

    Applying it adds only literals to the query plan, so it never shuffles and supports streaming.
    The exception is a category vocabulary, which is unbounded and so is joined as a lookup table.
    """

    _kinds: ClassVar[dict[str, type["Fitted"]]] = {}

    def __init_subclass__(cls) -> None:
        Fitted._kinds[cls.__name__] = cls

    @abstractmethod
    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the fitted statistics to any DataFrame that has the fitted columns."""

    def to_document(self) -> dict:
        """Serialize the transformer to a JSON-compatible dict."""
        return {"kind": type(self).__name__, "state": self._state()}

    @staticmethod
    def from_document(document: dict) -> "Fitted":
        """Deserialize a transformer from the output of ``to_document``."""
        return Fitted._kinds[document["kind"]]._restore(document["state"])

    def _state(self) -> dict:
        return asdict(self)

    @classmethod
    def _restore(cls, state: dict) -> "Fitted":
        return cls(**state)


@dataclass(frozen=True)
class Chain(Fitted):
    """A pipeline of fitted transformers that are serialized together and applied in order."""

    steps: list[Fitted]

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply each step to the output of the previous step."""
        return reduce(lambda acc, step: step.transform(acc), self.steps, df)

    def _state(self) -> dict:
        return {"steps": [step.to_document() for step in self.steps]}

    @classmethod
    def _restore(cls, state: dict) -> "Chain":
        return cls([Fitted.from_document(step) for step in state["steps"]])

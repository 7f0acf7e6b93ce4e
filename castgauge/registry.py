"""Registry for looking up metrics and forecasters by name."""

from collections.abc import Iterable
from typing import Any, Generic, TypeVar

T = TypeVar("T")


class Registry(Generic[T]):
    """A case-insensitive registry of classes keyed by their `name`. Unknown and duplicate names raise `ValueError`."""

    def __init__(self, kind: str, members: Iterable[type[T]] = ()):
        self._what = kind
        self._members: dict[str, type[T]] = {}
        for member in members:
            self.register(member)

    def register(self, member: type[T]) -> type[T]:
        """Register a class. Can be used as a decorator."""
        existing = self._members.get(member.name.lower())
        if existing is not None:
            raise ValueError(
                f"The {self._what} name {member.name!r} is already taken by {existing.__qualname__}"
            )
        self._members[member.name.lower()] = member
        return member

    def names(self) -> list[str]:
        """Return all registered names, sorted and in their original case."""
        return sorted(member.name for member in self._members.values())

    def create(self, name: str, **settings: Any) -> T:
        """Instantiate the class registered under `name`."""
        if name.lower() not in self._members:
            raise ValueError(
                f"Unknown {self._what} {name!r}; choose from {self.names()}"
            )
        return self._members[name.lower()](**settings)

"""Loaders for user-editable JSON rules. Each reads the packaged default unless a path is given."""

import json
from importlib import resources
from pathlib import Path
from typing import NamedTuple


class ContractField(NamedTuple):
    name: str
    type: str
    nullable: bool


class LayerContract(NamedTuple):
    """Schema contract: the fields a source must provide and the lineage fields added at ingestion."""

    source_fields: list[ContractField]
    lineage_fields: list[ContractField]

    @property
    def fields(self) -> list[ContractField]:
        return self.source_fields + self.lineage_fields


class SourceMapping(NamedTuple):
    """Mapping of source fields to Bronze columns for sources whose ID starts with ``source_prefix``."""

    source_prefix: str
    fields: dict[str, str]


class Subscription(NamedTuple):
    """A consumer's subscription to one event type, optionally filtered by task type."""

    subscription: str
    event_type: str
    task_type: str | None = None


class ImportRule(NamedTuple):
    """Severity assigned to imports from a module, optionally restricted to specific names."""

    severity: str
    module: str
    submodules: bool = False
    names: list[str] | None = None


def load_contract(path: str | None = None) -> LayerContract:
    """Load the Bronze schema contract."""
    config = _load_json(path, "bronze_contract.json")
    return LayerContract(
        *(
            [ContractField(**field) for field in config.get(section, [])]
            for section in LayerContract._fields
        )
    )


def load_source_mappings(path: str | None = None) -> list[SourceMapping]:
    """Load per-source field mappings. The first mapping with a matching prefix applies."""
    return [SourceMapping(**rule) for rule in _load_json(path, "source_mapping.json")]


def load_subscriptions(path: str | None = None) -> list[Subscription]:
    """Load the subscriptions used to route run events to consumers."""
    return [Subscription(**rule) for rule in _load_json(path, "subscriptions.json")]


def load_import_rules(path: str | None = None) -> list[ImportRule]:
    """Load the rules that flag unsafe imports in serialized models. The first matching rule applies."""
    return [ImportRule(**rule) for rule in _load_json(path, "unsafe_imports.json")]


def load_gazetteer(path: str | None = None) -> list[tuple[str, str]]:
    """Load ``(name, entity type)`` pairs. Persons are first names; ``ordinary`` marks non-entity words."""
    return [
        (name, entity_type)
        for entity_type, names in _load_json(path, "gazetteer.json").items()
        for name in names
    ]


def _load_json(path: str | None, default_resource: str):
    source = Path(path) if path else resources.files(__package__) / default_resource
    return json.loads(source.read_text(encoding="utf-8"))

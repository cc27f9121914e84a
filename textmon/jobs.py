"""Discover jobs by name and build their arguments from JSON settings."""

import dataclasses
import inspect
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType, UnionType
from typing import Any, Union, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from textmon.plans import (
    alerts,
    backtest,
    corpus,
    dashboards,
    detectors,
    drift,
    evaluation,
    health,
    imports,
    log_queries,
    log_views,
    ml_pipelines,
    monitoring,
    references,
    releases,
    replay,
    sentiment,
    spam,
)
from textmon.streaming import (
    alerting,
    logs,
    monitors,
    released,
    services,
    serving,
    text_drift,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    *(
        imports,
        corpus,
        sentiment,
        ml_pipelines,
        spam,
        evaluation,
        replay,
        releases,
        backtest,
    ),
    *(
        references,
        drift,
        detectors,
        monitoring,
        dashboards,
        log_queries,
        log_views,
        alerts,
        health,
    ),
    *(serving, services, released, monitors, text_drift, logs, alerting),
)


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return the public ``(spark, data_dir, ...) -> DataFrame`` functions in ``modules`` by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_job(member)
    }


def build_job_arguments(job: Job, settings: Mapping[str, Any]) -> dict[str, Any]:
    """Build keyword arguments for ``job`` by merging nested JSON ``settings`` over its defaults."""
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return _apply_overrides(
        job, {parameter.name: parameter.default for parameter in parameters}, settings
    )


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return (
        has_job_params
        and signature.return_annotation is DataFrame
        and function.__name__[0] != "_"
    )


def _apply_overrides(
    target: Any, defaults: Mapping[str, Any], settings: Mapping[str, Any]
) -> dict:
    if unknown := sorted(set(settings) - set(defaults)):
        raise ValueError(
            f"{target.__name__} has no setting {unknown}, only {list(defaults)}"
        )
    type_hints = get_type_hints(target)
    return {
        name: _convert_setting(type_hints[name], defaults[name], value)
        for name, value in settings.items()
    }


def _convert_setting(target_type: Any, default: Any, value: Any) -> Any:
    """Deserialize a JSON value. An object becomes the first allowed dataclass with all its keys."""
    if isinstance(value, list):
        item_type = next(iter(get_args(target_type)), None)
        return tuple(_convert_setting(item_type, None, item) for item in value)
    if not isinstance(value, dict):
        return value
    allowed_types = (
        get_args(target_type)
        if get_origin(target_type) in (Union, UnionType)
        else (target_type,)
    )
    if mapping_type := next(
        (hint for hint in allowed_types if get_origin(hint) is Mapping), None
    ):
        return {
            key: _convert_setting(get_args(mapping_type)[1], None, item)
            for key, item in value.items()
        }
    classes = [
        cls for cls in (type(default), *allowed_types) if dataclasses.is_dataclass(cls)
    ]
    if not classes:
        return value
    target_type = next(
        (cls for cls in classes if value.keys() <= set(_field_names(cls))), classes[0]
    )
    defaults = {
        name: getattr(default, name, None) for name in _field_names(target_type)
    }
    changes = _apply_overrides(target_type, defaults, value)
    return (
        dataclasses.replace(default, **changes)
        if isinstance(default, target_type)
        else target_type(**changes)
    )


def _field_names(dataclass_type: type) -> list[str]:
    return [field.name for field in dataclasses.fields(dataclass_type)]

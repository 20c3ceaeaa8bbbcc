"""Recursively transform and test values of given types in nested structs, arrays and maps."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    exists,
    map_values,
    struct,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

LeafFunction = Callable[[Column, DataType], Column]


def contains_type(data_type: DataType, leaf_types: tuple[type, ...]) -> bool:
    """Check whether a type is or contains one of ``leaf_types`` at any depth, ignoring map keys."""
    if isinstance(data_type, StructType):
        return any(contains_type(field.dataType, leaf_types) for field in data_type)
    if isinstance(data_type, ArrayType):
        return contains_type(data_type.elementType, leaf_types)
    if isinstance(data_type, MapType):
        return contains_type(data_type.valueType, leaf_types)
    return isinstance(data_type, leaf_types)


def map_leaves(
    value: Column,
    data_type: DataType,
    leaf_types: tuple[type, ...],
    convert: LeafFunction,
) -> Column:
    """Apply ``convert`` to each leaf of ``value`` whose type is in ``leaf_types``."""

    def walk(node: Column, node_type: DataType) -> Column:
        if not contains_type(node_type, leaf_types):
            return node
        if isinstance(node_type, StructType):
            fields = [walk(node[f.name], f.dataType).alias(f.name) for f in node_type]
            return when(node.isNotNull(), struct(*fields))
        if isinstance(node_type, ArrayType):
            return transform(node, lambda element: walk(element, node_type.elementType))
        if isinstance(node_type, MapType):
            return transform_values(
                node, lambda _, entry: walk(entry, node_type.valueType)
            )
        return convert(node, node_type)

    return walk(value, data_type)


def any_leaf(
    value: Column,
    data_type: DataType,
    leaf_types: tuple[type, ...],
    predicate: LeafFunction,
) -> Column:
    """Check whether any leaf whose type is in ``leaf_types`` satisfies ``predicate``.

    ``data_type`` must be or contain one of ``leaf_types``.
    """

    def walk(node: Column, node_type: DataType) -> Column:
        if isinstance(node_type, StructType):
            fields = [
                field
                for field in node_type
                if contains_type(field.dataType, leaf_types)
            ]
            return reduce(
                or_, [walk(node[field.name], field.dataType) for field in fields]
            )
        if isinstance(node_type, ArrayType):
            return exists(node, lambda element: walk(element, node_type.elementType))
        if isinstance(node_type, MapType):
            return walk(map_values(node), ArrayType(node_type.valueType))
        return predicate(node, node_type)

    return walk(value, data_type)

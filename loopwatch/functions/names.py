"""Naming conventions that map signals and score tags to their control loop."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    element_at,
    lit,
    split,
    substring_index,
    translate,
    when,
)

from loopwatch.config import SCORE_TAG_SUFFIX, SHARED_ROLE, Settings, feature_name

_SEPARATORS = "\\/ "


def sanitize_name(name: Column | str) -> Column:
    """Replace each backslash, slash and space in a signal name with an underscore."""
    return translate(name, _SEPARATORS, "___")


def get_signal_role(name: Column, loop: Column, settings: Settings) -> Column:
    """Return the named signal's role in `loop`, or null if it has none."""
    role = when(name == settings.shared_signal, SHARED_ROLE)
    sanitized_name = sanitize_name(name)
    for own_role, suffix in settings.role_suffixes:
        role = role.when(sanitized_name == concat(loop, lit(suffix)), own_role)
    return role


def loop_name_from_tag(description: Column | str) -> Column:
    """Extract the loop name from a tag description: the text before the first backslash."""
    return substring_index(description, "\\", 1)


def score_tag_for_loop(loop: Column | str) -> Column:
    """Build the description of a loop's score tag."""
    return concat(loop, lit(SCORE_TAG_SUFFIX))


def loop_name_from_file(file_name: Column | str) -> Column:
    """Extract the loop name from an export file name: the text before the first dot."""
    return substring_index(file_name, ".", 1)


def export_column_names(loop: str, settings: Settings) -> list[str]:
    """Return a loop's feature names prefixed by signal instead of role, e.g. ``X_MV_std_6h`` for ``mv_std_6h``."""
    shared_signal = settings.shared_signal.translate(str.maketrans(_SEPARATORS, "___"))
    signals = [*(loop + suffix for _, suffix in settings.role_suffixes), shared_signal]
    return [
        feature_name(signal, *measure)
        for signal in signals
        for measure in settings.measures
    ]


def export_column_name(loop: Column, position: Column, settings: Settings) -> Column:
    """Return the entry of `export_column_names` at the 1-based `position`."""
    is_loop_specific = position <= len(settings.own_roles) * len(settings.measures)
    base_name = element_at(
        _string_array_literal(export_column_names("", settings)), position
    )
    return concat(when(is_loop_specific, loop).otherwise(""), base_name)


def feature_name_at(position: Column, settings: Settings) -> Column:
    """Return the feature name at the 1-based `position`."""
    return element_at(_string_array_literal(settings.feature_names), position)


def _string_array_literal(values: Sequence[str]) -> Column:
    """Build a string array from a single literal to avoid one JVM call per element."""
    return split(lit("\0".join(values)), "\0")

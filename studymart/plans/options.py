"""Configuration options for warehouse loads."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LoadOptions:
    """Options that control a warehouse load.

    strict: fail the whole load if any row is invalid, instead of quarantining that row.
    incremental: keep existing facts and append only attempts not yet loaded. Existing facts
        are not restated when, for example, a course's instructor changes.
    null_safe: create a new course version when a category name changes to or from null.
    sorted_keys: generate surrogate keys that do not depend on the source file layout. This
        requires a global sort of the fact table.
    """

    strict: bool = False
    incremental: bool = False
    null_safe: bool = False
    sorted_keys: bool = False


DEFAULT_LOAD_OPTIONS = LoadOptions()

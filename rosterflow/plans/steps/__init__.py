"""Pipeline steps run in isolation, for debugging where a value is changed or lost."""

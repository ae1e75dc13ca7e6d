"""Path-agnostic DataFrame operators that treat brand, account and run as ordinary columns."""

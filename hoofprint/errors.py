"""Exceptions for user-correctable errors."""


class InvalidRequest(ValueError):
    """A job's arguments are invalid. No output has been written."""


class InvalidSettings(ValueError):
    """A settings file contains an unknown entry or is missing a required one."""


class InvalidDictionary(ValueError):
    """The course and region dictionaries are inconsistent."""

"""Exceptions raised by the library. Invalid rows never raise: jobs quarantine them with a rejection reason."""


class TermloomError(Exception):
    """Base class of every error raised by the library."""


class InvalidDefinition(TermloomError, ValueError):
    """An index definition, model or setting is invalid."""


class InvalidRequest(TermloomError, ValueError):
    """A request is malformed or refers to something the index does not contain."""


class UnknownField(TermloomError, LookupError):
    """A typed document table has no column with the given name."""


class IndexExists(TermloomError):
    """An index with the given name already exists and a rebuild was not requested."""


class UnknownIndex(TermloomError, LookupError):
    """The catalog has no index with the given name."""


class UnknownTable(TermloomError, LookupError):
    """The table has no commits yet."""


class ConcurrentWrite(TermloomError):
    """Another job committed first. Nothing was changed, so the job can be retried."""

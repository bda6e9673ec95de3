"""Keeping the store and its reports current as the change feed streams in."""

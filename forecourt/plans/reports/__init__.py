"""Business reports for the snowflake and bridge warehouse schemas.

Names are matched exactly and sorted by code point. Identical names are grouped regardless of id.
"""

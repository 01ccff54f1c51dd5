"""Writers for reports and stored tables.

Writers never delete data. Output is written to a staging path and then renamed into place, and
the previous output is archived in a sibling ``_superseded`` directory.
"""

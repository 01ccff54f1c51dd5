"""Core jobs: the sector analysis and the weekly pipeline from report files to the worklist."""

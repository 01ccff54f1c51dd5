"""Load, availability and alert reports for network operations teams."""

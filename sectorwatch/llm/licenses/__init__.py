"""Licence detection by conditional compression: ``templates`` holds the reference texts, ``scan`` searches for them."""

"""Queries over the equipment and relay graph and the logger series it references."""

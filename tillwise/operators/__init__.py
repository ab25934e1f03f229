"""Skew-resistant DataFrame operators that spread hot keys and large groups across tasks."""

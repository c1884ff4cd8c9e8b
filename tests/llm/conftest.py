"""Puts the tests' own helpers on the path."""

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

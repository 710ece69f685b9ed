import os
import sys

sys.path[:0] = [os.path.dirname(__file__)]

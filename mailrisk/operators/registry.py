"""Versions of the three cascade models, and which one serves.

A registry is a folder on the shared file system. ``versions`` has one folder per saved version; its
manifest is written last, so a version without one is incomplete. ``releases`` has one small
file per release with the name of a version, and the last release serves.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import SparkSession

from mailrisk.operators import models as ML
from mailrisk.session import path_exists

KINDS = {"text": ML.TextModel, "url": ML.UrlModel, "meta": ML.MetaModel}

"""Waybill: load, validate, publish and analyse shipment data with Spark."""

__version__ = "0.1.0"

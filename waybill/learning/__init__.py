"""Models trained on shipment history: prediction, segmentation, attribution, anomaly detection."""

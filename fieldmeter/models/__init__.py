"""Calibration and regression models trained on spot checks and sensor readings."""

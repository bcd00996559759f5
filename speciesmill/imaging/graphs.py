"""Inference with a pretrained network, such as a CNN, exported as an ONNX graph."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from speciesmill.imaging.pixels import apply_in_padded_blocks

# Names that exporters use for the primary output of a multi-output graph.
_OUTPUT_NAMES = ("predictions", "output")
_INFERENCE_BATCH_SIZE = 8


def run_graph(graph: bytes, images: np.ndarray) -> np.ndarray:
    """Return one feature vector per image in a scaled (n, size, size, 3) array. Feature maps are average-pooled."""
    if not len(images):
        return run_graph(graph, np.zeros((1, *images.shape[1:])))[:0]
    session = _get_session(graph)
    model_input = session.get_inputs()[0]
    output_names = [output.name for output in session.get_outputs()]
    output_name = next(
        (name for name in _OUTPUT_NAMES if name in output_names), output_names[0]
    )
    channels_last = model_input.shape[-1] == 3

    def run_batch(batch: np.ndarray) -> np.ndarray:
        return _global_average_pool(
            session.run([output_name], {model_input.name: batch})[0], channels_last
        ).reshape(len(batch), -1)

    inputs = (images if channels_last else images.transpose(0, 3, 1, 2)).astype(
        np.float32
    )
    batch_dim = model_input.shape[0]
    return apply_in_padded_blocks(
        run_batch,
        inputs,
        (
            batch_dim
            if isinstance(batch_dim, int) and batch_dim > 0
            else _INFERENCE_BATCH_SIZE
        ),
    )


def _global_average_pool(outputs: np.ndarray, channels_last: bool) -> np.ndarray:
    """Average 4D feature maps over their spatial axes.

    Square images produce square feature maps, so the axis whose size differs is the channel axis. If the shape is
    ambiguous, fall back to the input layout given by `channels_last`.
    """
    if outputs.ndim != 4:
        return outputs.astype(np.float64)
    _, dim1, dim2, dim3 = outputs.shape
    if (dim1 == dim2) != (dim2 == dim3):
        channels_last = dim1 == dim2
    return outputs.mean(axis=(1, 2) if channels_last else (2, 3), dtype=np.float64)


@lru_cache(maxsize=8)
def _get_session(graph: bytes):
    """Return an inference session, cached per worker. It is single-threaded as Spark already runs one task per core."""
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    return onnxruntime.InferenceSession(
        graph, options, providers=["CPUExecutionProvider"]
    )

-- Streamed scores end equal to batch scoring.
{=whatif_linear_scoring}

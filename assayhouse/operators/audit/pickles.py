"""Extract a pickle's imports by static analysis of its opcodes. Nothing is ever unpickled or executed."""

import pickletools
from collections.abc import Iterator
from typing import BinaryIO

# Unpickling protocols below 3 maps these Python 2 modules to their Python 3 names, so the scan must do the same.
_MODULE_ALIASES = {
    "__builtin__": "builtins",
    "commands": "subprocess",
    "httplib": "http.client",
}


def extract_pickle_imports(stream: BinaryIO) -> set[tuple[str, str]] | None:
    """Return the ``(module, name)`` pairs that loading the first pickle in the stream would import.

    Return ``None`` if the pickle is unreadable because it has an unknown opcode or is truncated. Protocol 4 reads
    both names from the stack, so the stack is simulated, keeping strings and using ``None`` for all other values.
    """
    imports = set()
    stack = []
    marks = []
    memo = {}
    protocol = 0
    try:
        for opcode, argument in _iter_opcodes(stream):
            opcode_name, top = opcode.name, stack[-1] if stack else None
            if opcode_name in ("GLOBAL", "INST"):
                imports.add(argument)
            elif (
                opcode_name == "STACK_GLOBAL"
                and len(stack) > 1
                and None not in stack[-2:]
            ):
                imports.add(tuple(stack[-2:]))

            if opcode_name == "PROTO":
                protocol = argument
            elif opcode_name == "MARK":
                marks.append(len(stack))
            elif opcode_name == "POP" and marks and marks[-1] == len(stack):
                marks.pop()
            elif opcode_name == "DUP":
                stack.append(top)
            elif opcode_name in ("MEMOIZE", "PUT", "BINPUT", "LONG_BINPUT"):
                memo[len(memo) if argument is None else argument] = top
            elif opcode_name in ("GET", "BINGET", "LONG_BINGET"):
                stack.append(memo.get(argument))
            else:
                _apply_opcode(opcode, argument, stack, marks)
    except (KeyError, ValueError, OverflowError, MemoryError):
        return None
    aliases = _MODULE_ALIASES if protocol < 3 else {}
    return {(aliases.get(module, module), name) for module, name in imports}


def _iter_opcodes(stream: BinaryIO) -> Iterator[tuple[pickletools.OpcodeInfo, object]]:
    """Yield ``(opcode, argument)`` pairs until the ``STOP`` opcode.

    ``pickletools.genops`` rejects some names and numbers that the unpickler accepts, which would hide later opcodes.
    """
    while (
        opcode := pickletools.code2op[stream.read(1).decode("latin-1")]
    ).name != "STOP":
        if opcode.name in ("GLOBAL", "INST"):
            yield opcode, (_read_line(stream), _read_line(stream))
        elif opcode.name in ("INT", "LONG", "FLOAT"):
            yield opcode, _read_line(stream)
        else:
            yield opcode, opcode.arg and opcode.arg.reader(stream)


def _read_line(stream: BinaryIO) -> str:
    return stream.readline().decode().removesuffix("\n")


def _apply_opcode(
    opcode: pickletools.OpcodeInfo, argument: object, stack: list, marks: list[int]
) -> None:
    operands = opcode.stack_before
    if pickletools.markobject in operands:
        del stack[marks.pop() if marks else 0 :]
        operands = operands[: operands.index(pickletools.markobject)]
    del stack[max(len(stack) - len(operands), 0) :]
    pushes_string = opcode.stack_after in (
        [pickletools.pyunicode],
        [pickletools.pybytes_or_str],
    )
    stack += [argument] if pushes_string else [None] * len(opcode.stack_after)
